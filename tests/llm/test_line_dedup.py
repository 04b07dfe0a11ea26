from linkgraph.llm.line_dedup import MIN_WORDS, drop_repeated_lines


def near(a: str, b: str) -> bool:
    x, y = a.split(" "), b.split(" ")
    if x == y:
        return True
    if min(len(x), len(y)) < MIN_WORDS or abs(len(x) - len(y)) > 1:
        return False
    drop = lambda w, i: w[:i] + w[i + 1 :]
    if len(x) == len(y):
        return sum(p != q for p, q in zip(x, y, strict=True)) == 1
    long, short = (x, y) if len(x) > len(y) else (y, x)
    return any(drop(long, i) == short for i in range(len(long)))


def expected(docs):
    """Every line is compared with every earlier line."""
    lines = sorted((i, k, line.strip()) for i, text in docs for k, line in enumerate((text or "").split("\n")) if line.strip())
    gone = {(i, k) for n, (i, k, a) in enumerate(lines) if any(near(a, b) for _, _, b in lines[:n])}
    return {i: text and "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in gone) for i, text in docs}


def test_drops_equal_lines_and_lines_one_word_apart(spark):
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [
        (1, base + "\nshort line\n\n" + base),
        (2, base.replace("delta", "DELTA") + "\nown text here\nshort line"),
        (3, base + " lambda"),
        (4, base.replace("alpha ", "")),
        (5, base.replace("alpha", "x").replace("beta", "y")),
        (6, "the the the the the the the the\nthe the the the the the the a\nshort lines"),
        (7, None),
        (8, ""),
        (9, "the the the the the the the the the"),
        (10, " ".join(f"word{i}" for i in range(3000))),
        (11, " ".join(f"word{i}" for i in range(3001))),
    ] + [(20 + i, f"{base} item number {i} of the list") for i in range(30)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_dropped string")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(rows).collect()}
    assert got == expected(docs)


def test_empty_table_and_repeated_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in drop_repeated_lines(rows).collect()) == [(0, ""), (1, "a b"), (1, "a b")]


def test_a_repeated_row_does_not_hide_near_repeats(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, line), (1, line), (2, line.replace("five", "fifth"))]  # made up
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == [(1, line), (1, line), (2, "")]
