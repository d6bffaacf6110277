import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; ids count from 0, and an extra column clashes with result names."""
    def make(texts, first=0):
        rows = [(first + k, t, "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string")
    return make


# Made-up texts: white space of all kinds, no words, one very long word, other scripts.
ODD_TEXTS = [None, "", " ", "\n\t", "word", "word", "Word", "a b c", "a  b\tc", "x" * 70000, "Grüße 日本語 𝄞 ▁ tekst",
             " leading and trailing ", "a b c " * 5000]
