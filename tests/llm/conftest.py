import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of texts, numbered from 1, with further columns by keyword."""
    def make(texts, ids=None, langs=None, sources=None):
        ids = ids or range(1, len(texts) + 1)
        langs, sources = langs or [None] * len(texts), sources or ["web"] * len(texts)
        return spark.createDataFrame([(i, t, lang, s, len(t or '')) for i, t, lang, s in zip(ids, texts, langs, sources)],
                                     DOCUMENTS)
    return make
