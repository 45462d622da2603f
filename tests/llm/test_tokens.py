"""Token files, packing, counts and piece ids against the tokenizer libraries themselves."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from llm.rows import ODD_TEXTS, SCHEMA, WORDS, documents
from surveyframe.llm.grammar_files import LEAST_COUNT, Expander, compress, frequent_pairs, read_token_files, write_token_files
from surveyframe.llm.packing import Limits, pack, pack_documents
from surveyframe.llm.pieces import PieceCodec, encode_pieces
from surveyframe.llm.token_counts import ChunkedCounter, count_tokens
from surveyframe.session import work_dir

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(WORD_FILE)
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_grammar_gives_back_every_range():
    random = np.random.default_rng(1)
    for ids in ([], [7], [5] * 501, [1, 2] * 300, random.integers(0, 9, 4000)):
        ids = np.array(ids, np.uint32)
        expander = Expander(compress(ids, least=2))
        assert (expander.ids(0, len(ids)) == ids).all()
        assert (expander.ids(len(ids) // 3, len(ids) // 2) == ids[len(ids) // 3 : len(ids) // 2]).all()


def test_no_frequent_pair_is_left():
    ids = np.tile(np.random.default_rng(7).integers(0, 40_000, 4096), 30).astype(np.uint32)
    grammar = compress(ids)
    assert not len(frequent_pairs(grammar.symbols, LEAST_COUNT)) and grammar.lengths.max() > 64
    assert (Expander(grammar).ids(0, len(ids)) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, library_ids):
    rows, docs = documents(spark)
    folder = work_dir(spark, "test-token-files")
    write_token_files(docs, folder, WORD_FILE, block_tokens=3000)
    found = read_token_files(spark, folder).collect()
    expected = Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, text, *_ in rows for ids in [library_ids(text)])
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    found.sort(key=lambda r: r.start)
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]


def test_packing_keeps_every_limit_and_id():
    random = np.random.default_rng(2)
    tokens = random.integers(1, 300, 200)
    prompts = random.integers(0, 200, 200)
    limits = Limits(tokens=128, segments=4, loss=60)
    sequences, placed = defaultdict(list), defaultdict(list)
    for piece in pack(tokens, prompts, limits):
        sequences[piece.sequence].append(piece)
        placed[piece.example].append((piece.start, piece.length))
    for example, pieces in placed.items():
        ends = [start + length for start, length in sorted(pieces)]
        assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == tokens[example]
    assert len(placed) == len(tokens)
    for pieces in sequences.values():
        total = sum(p.length for p in pieces)
        loss = sum(max(0, p.start + p.length - max(p.start, prompts[p.example])) for p in pieces)
        assert total <= 128 and total & (total - 1) == 0 and len(pieces) <= 4 and loss <= 60


def test_packed_documents_cover_each_text(spark, library_ids):
    rows, docs = documents(spark)
    texts = {doc_id: library_ids(text) for doc_id, text, *_ in rows if doc_id is not None}
    found = pack_documents(docs, WORD_FILE, pool=16).collect()
    assert sum(r.length for r in found) == sum(len(library_ids(text)) for _, text, *_ in rows)
    for r in found:
        if r.doc_id is not None:
            ids = texts[r.doc_id]
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert all(n == 4096 or n & (n - 1) == 0 for n in ends.values())


def test_prompts_come_first_only_when_asked_for(spark, library_ids):
    docs = spark.createDataFrame([(1, "two words", "a prompt")], "doc_id long, text string, prompt string")
    alone, after = len(library_ids("two words")), len(library_ids("a prompt")) - 1
    assert [r.length for r in pack_documents(docs.drop("prompt"), WORD_FILE).collect()] == [
        r.length for r in pack_documents(docs, WORD_FILE).collect()
    ]
    assert {r.doc_tokens for r in pack_documents(docs, WORD_FILE).collect()} == {alone}
    assert {r.doc_tokens for r in pack_documents(docs, WORD_FILE, prompt="prompt").collect()} == {alone + after}


def test_chunked_counts_equal_whole_ones():
    model, counter = SentencePieceProcessor(model_file=PIECE_FILE), ChunkedCounter(PIECE_FILE, chunk=90, overlap=8)
    for text in [*filter(None, ODD_TEXTS), "one two  three\n" * 90, " " * 900, "é̀▁ " * 300]:
        assert counter.count(text) == len(model.encode(text))


def test_piece_ids_equal_the_library_and_decode(spark):
    rows, docs = documents(spark)
    model = SentencePieceProcessor(model_file=PIECE_FILE)
    texts = {doc_id: text or "" for doc_id, text, *_ in rows if doc_id is not None}
    for r in encode_pieces(docs, PIECE_FILE).where("doc_id is not null").collect():
        assert r.ids == model.encode(texts[r.doc_id]) and r.is_exact
    for r in count_tokens(docs, PIECE_FILE, limit=1000).where("doc_id is not null").collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 1000)


def test_best_path_has_the_best_score():
    pieces = {"a": (0, -1.0), "b": (1, -1.5), "ab": (2, -1.2), "ba": (3, -3.5), "aba": (4, -2.4), "▁": (5, -0.5)}
    codec = PieceCodec(pieces, list(range(10, 266)), merges=False)
    score = {number: value for number, value in pieces.values()}

    def best(text):
        starts = [p for p in pieces if text.startswith(p)]
        return max((pieces[p][1] + best(text[len(p) :]) for p in starts), default=0.0) if text else 0.0

    for text in ("abab", "aabba", "babaab", "abaaba"):
        assert sum(score[i] for i in codec.best_path(text)) == pytest.approx(best(text))


def test_the_kind_of_a_model_is_read_from_its_file(tmp_path):
    chance = random.Random(6)
    texts = [" ".join(chance.choices(WORDS, k=12)) for _ in range(300)]

    def train(name, **options):
        SentencePieceTrainer.train(
            sentence_iterator=iter(texts),
            model_prefix=str(tmp_path / name),
            vocab_size=330,
            hard_vocab_limit=False,
            byte_fallback=True,
            remove_extra_whitespaces=False,
            minloglevel=2,
            **options,
        )
        return str(tmp_path / f"{name}.model")

    path = train("plain", normalization_rule_name="identity")
    codec, model = PieceCodec.from_file(path), SentencePieceProcessor(model_file=path)
    for text in [*texts[:50], "stonemarket  riverine É漢 x"]:
        assert codec.encode(text).tolist() == model.encode(text)
    with pytest.raises(ValueError, match="as they are"):
        PieceCodec.from_file(train("normal", normalization_rule_name="nmt_nfkc"))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    folder = work_dir(spark, "test-no-tokens")
    write_token_files(docs, folder, WORD_FILE)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(docs, WORD_FILE).count() == count_tokens(docs, PIECE_FILE).count() == 0
