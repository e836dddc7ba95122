import pytest

# Made-up documents: null and empty texts, a repeated row, near copies, and columns named like internal ones.
ODD = [
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa", "a", "x"),
    (2, "alpha beta gamma delta epsilon zeta eta theta iota kappa", None, "x"),
    (2, "alpha beta gamma delta epsilon zeta eta theta iota kappa", None, "x"),
    (3, None, "b", None),
    (4, "", "b", "y"),
    (5, " \n\t ", "b", "y"),
    (6, "one", "c", "y"),
    (7, "ñandú über 漢字 😀 " * 3000, "c", "z"),
    (None, "a row without an id", "d", "z"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, fingerprint string, id string")
