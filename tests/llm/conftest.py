import pytest

from conftest_llm import prose

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# columns that carry the names of the operators' own working columns
CLASHING = DOCUMENT + ", row string, id long, content string, key long, score double, body string, common string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows, with extra columns of clashing names."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, None, s, None if t is None else len(t), "x", 1, "x", 1, 0.5, "x", "x") for i, t, s in rows], CLASHING)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, very long, repeated and tied rows."""
    long = prose(1, 60_000)
    return make_docs([
        (1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, long, "a"), (5, long, "b"), (6, "word", None),
        (7, prose(2, 80), "a"), (7, prose(2, 80), "a"), (8, "naïve Ärger 数据 ... !!!", "c"), (None, prose(3, 50), "a"), (9, "line\n" * 500, "b"),
    ])
