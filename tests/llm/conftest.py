import pytest

#: Odd texts, made up for the tests: nothing, blanks only, ties, other scripts,
#: control characters and repeated lines.
ODD = [
    None, "", " ", "\n\n", "one", "one", "one two", "One TWO", "a b c d e f g h a b c d e f g h", "x\x1cy z w", "é 日本 😀 ​x", "same line\nsame line\nother",
    "\x0b\x0c\r\t tabs \t", "# $ % | < >", "\\ <|turn|> \\| |", "aaaa " * 30,
]


@pytest.fixture()
def odd_documents(spark):
    """Documents with odd texts, null keys and columns whose names operators use themselves."""

    def build(more=()):
        texts = [*ODD, *more]
        rows = [(i, t, [None, "en", "de"][i % 3], [None, "web"][i % 2], 1, "x", 2.0, 3) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, fingerprint string, size double, n_words int")

    return build


@pytest.fixture()
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
