import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows, with a
    column that operators use as a name of their own."""
    def make(rows):
        full = [(*row, *("en", "web")[len(row) - 2:]) if len(row) < 4 else row for row in rows]
        return spark.createDataFrame(
            [(doc_id, text, lang, source, len(text) if text is not None else None, 1) for doc_id, text, lang, source in full],
            "doc_id long, text string, lang string, source string, n_chars long, bits int")
    return make
