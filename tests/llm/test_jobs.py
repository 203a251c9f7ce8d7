"""The text jobs over the tables of a folder, and the stages that chain them."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from loanlens.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
COMMON = {"en": "the of and to in that is with for was on are by this from".split(),
          "de": "der die und das ist nicht mit ein auf für sich dem von zu im".split()}


def prose(lang, seed):
    """Invented prose: common words of a language between made-up ones."""
    rnd = random.Random(seed)
    ends = {"en": ["ing", "tion", "ly", "ed"], "de": ["ung", "keit", "lich", "en"]}[lang]
    made_up = lambda: "".join(rnd.choice("bdfglmnprst") + rnd.choice("aeiou") for _ in range(rnd.randint(1, 3))) + rnd.choice(ends)
    lines = [" ".join(rnd.choice(COMMON[lang]) if k % 2 else made_up() for k in range(rnd.randint(8, 14))) + "."
             for _ in range(12)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small ``documents`` table with a near copy, an exact copy, junk, a null and an empty text."""
    base = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(lang, i), lang, f"site{i % 3}", 0) for i in range(1, 61) for lang in [("en", "de")[i % 2]]]
    rows += [(61, rows[0][1] + " one more word", "de", "site1", 0), (62, rows[1][1], "en", "site2", 0),
             (63, "# * $ % & | " * 40, "en", "site0", 0), (64, None, None, None, None), (65, "", "en", "site1", 0)]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(f"{base}/documents.parquet")
    return base


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def library_ids(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text, add_special_tokens=False).ids + [end]


def test_checksums_of_packed_pieces(spark, folder):
    ids = {i: library_ids("byte_bpe_50k.json", t, 0) for i, t in texts(spark, folder).items()}
    pieces = queries.packed_sequences(spark, folder).collect()
    assert all(r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length]) for r in pieces)
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in pieces)


def test_checksums_of_token_files(spark, folder):
    start = 0
    rows = {r.doc_id: r for r in queries.document_token_files(spark, folder).collect()}
    for i, text in sorted(texts(spark, folder).items()):
        ids = library_ids("word_bpe_49k.json", text, 1)
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_held_out_documents_do_not_teach(spark, folder, tmp_path):
    rows = queries.document_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in rows if r.doc_id <= 60)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Labels of held-out documents are replaced by a made-up one, which must leave no trace.
    docs.selectExpr("doc_id", "text", "if(crc32(cast(doc_id as string)) % 5 = 0, 'xx', lang) as lang", "source",
                    "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.document_languages(spark, str(tmp_path)).collect()) == sorted(rows)
