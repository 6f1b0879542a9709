import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mintwatch.llm import id_coder, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, id_coder.LARGEST_ID)), max_size=300))
def test_blocks_give_back_their_ids(ids):
    blocks, sums = id_coder.encode_blocks(np.array(ids, np.int64))
    assert id_coder.decode_blocks(blocks, sums, len(ids)).tolist() == ids


def test_long_and_damaged_blocks():
    ids = np.random.default_rng(2).zipf(1.2, 3 * id_coder.BLOCK + 5) % 60_000
    blocks, sums = id_coder.encode_blocks(ids)
    assert len(blocks) == 4 and (id_coder.decode_blocks(blocks, sums, len(ids)) == ids).all()
    assert sum(map(len, blocks)) < 2 * len(ids)
    blocks[1] = blocks[1][:50] + bytes([blocks[1][50] ^ 1]) + blocks[1][51:]
    with pytest.raises(ValueError, match="block 1"):
        id_coder.decode_blocks(blocks, sums, len(ids))
    with pytest.raises(ValueError):
        id_coder.encode_blocks(np.array([1 << 16]))


TEXTS = st.lists(st.one_of(
    st.sampled_from(["word", "It's", "é,", "<|endoftext|>", "ΑΣ.", "a.b.", "!!", ").", ",", "\x1c",
                     " ", " ", "12,", "x_y;", "I'LL,", "é?", "\x85", "ﬁ.", "日本,"]),
    st.text(max_size=6), st.sampled_from([" ", "\n", "\t", "  "])), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_pieces_give_the_tokenizers_own_ids(text):
    encoder = token_files._encoder(PATH)
    assert encoder.by_piece
    wanted = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == wanted


def test_files_hold_every_text(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    token_files.write_token_files(docs, str(tmp_path / "ids"), PATH, end_id=2)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    rows = sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())
    assert len(got) == len(rows)
    for r, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents_and_null_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, None), (3, ""), (3, ""), (1, "a")], "doc_id long, text string")
    for name, rows, n in (("some", docs, 4), ("none", docs.limit(0), 0)):
        token_files.write_token_files(rows, str(tmp_path / name), PATH, end_id=2)
        assert token_files.read_token_files(spark, str(tmp_path / name)).count() == n


def test_every_letter_before_punctuation_has_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_files.PieceEncoder(path)
    assert encoder.by_piece
    letters = [c for c in map(chr, range(0x20000)) if c.isalnum()]
    texts = [f"a{c}, b{c}! {c}" for c in letters]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [c for c, got, want in zip(letters, encoder.encode(texts), whole, strict=True)
             if got != np.array(want.ids, "<u4").tobytes()]
    assert not wrong


def test_coding_takes_little_memory_beside_the_ids():
    ids = np.random.default_rng(4).integers(0, 900, 256 * id_coder.BLOCK).astype("<u4")
    tracemalloc.start()
    blocks, sums = id_coder.encode_blocks(ids)
    coding = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    assert (id_coder.decode_blocks(blocks, sums, len(ids)) == ids).all()
    decoding = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(coding, decoding) < 24 * len(ids)


def test_workers_keep_no_pieces_after_a_task(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(50)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), PATH, end_id=2)

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(token_files._encoder(PATH).known)]})

    assert {r.n for r in spark.range(8).mapInArrow(kept, "n long").collect()} == {0}


def test_new_words_share_calls_of_the_tokenizer():
    encoder = token_files.PieceEncoder(PATH)
    tokenizer, given = encoder.tokenizer, []

    class Recording:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recording()
    letters = "abcdefghij"
    words = [a + b + c for a in letters for b in letters for c in letters]
    text = " ".join(w + "***" * (i % 3 == 0) for i, w in enumerate(words))
    wanted = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == wanted
    assert len(given) < len(words) / 10


def test_words_and_marks_beside_each_other_have_the_tokenizers_ids():
    encoder = token_files.PieceEncoder(PATH)
    marks = [chr(i) for i in range(33, 127) if not chr(i).isalnum()]
    # Made-up words; some letters become a letter and a mark.
    words = ["word", "GELDİ", "क़लम", "x1", "it's", "<|endoftext|>", "日本", "\x85", "ß"]
    texts = [" ".join(f"{w}{m} {m}{w} {w}{m}{n}" for w in words) for m in marks for n in marks]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, got, want in zip(texts, encoder.encode(texts), whole, strict=True):
        assert np.frombuffer(got, "<u4").tolist() == want.ids, text


def test_forms_of_a_word_go_to_the_tokenizer_once():
    encoder = token_files.PieceEncoder(PATH)
    tokenizer, given = encoder.tokenizer, []

    class Recording:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recording()
    texts = ["Harbour, harbour. HARBOUR! <|ENDOFTEXT|>", "harbour*** Harbour"]
    for text, got in zip(texts, encoder.encode(texts), strict=True):
        wanted = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got, "<u4").tolist() == wanted
    assert " ".join(given).lower().split().count("harbour") == 1
