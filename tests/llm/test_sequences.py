"""Token stores, packing, vector search and conversations."""

from __future__ import annotations

import os
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing, quotes, token_store, tokens, topk

TEXTS = [(5, "The boat, the reef  and\nthe SEA's 123 waves"), (1, None), (3, ""), (2, "  "), (9, "ÄÖ é́ <|endoftext|> \t x y"),
         (7, "tide " * 30_000), (3, "again")]


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows],
                                 "doc_id long, text string, length int, start string").repartition(2)


def test_encoders_agree_with_the_tokenizers_library(spark, odd_dir):
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").limit(300).collect()]
    texts += [t for _, t in TEXTS] + ["a  b   c \n d\n\n e ", "<|endoftext|><|startoftext|> x", "Σ ΟΔΟΣ\x1cß\x85 　z"]
    plain = [t or "" for t in texts]
    for name, encode in (("word_bpe_49k.json", lambda ts: map(tokens.word_encoder(_tokenizer("word_bpe_49k.json")).encode, ts)),
                         ("byte_bpe_50k.json",
                          lambda ts: map(tokens.byte_level_encoder(_tokenizer("byte_bpe_50k.json")).encode, ts))):
        expected = Tokenizer.from_file(_tokenizer(name)).encode_batch(plain, add_special_tokens=False)
        assert [list(x) for x in encode(texts)] == [x.ids for x in expected]


@pytest.mark.parametrize("n", [1, 1023, 1024, 1025, 300_000])
def test_blocks_decode_from_every_checkpoint(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 4999).astype("<u4")
    table = token_store.frequency_table(np.bincount(ids[: n // 2], minlength=5000))  # half the ids were never counted
    words, states, offsets = token_store.encode(ids, table)
    decoder = token_store.Decoder(table)
    for checkpoint in range(len(offsets)):
        start = checkpoint * token_store.CHECKPOINT_STEPS * token_store.LANES
        assert (decoder.decode(words, states, offsets, n, checkpoint) == ids[start:]).all()


def test_store_returns_all_ids_in_order(spark, scratch):
    path = os.path.join(scratch, "store")
    token_store.write_store(_documents(spark, TEXTS), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    rows = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(_tokenizer("word_bpe_49k.json")), 0
    assert [r.doc_id for r in rows] == sorted(i for i, _ in TEXTS)
    expected = {(i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t in TEXTS}
    assert {(r.doc_id, bytes(r.ids)) for r in rows} == expected
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
    token_store.write_store(_documents(spark, []), f"{path}-empty", _tokenizer("word_bpe_49k.json"), end_id=2)
    assert token_store.read_store(spark, f"{path}-empty").count() == 0


def test_packing_is_gapless_and_tight(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(
        _documents(spark, [(10_000 + i, t) for i, t in TEXTS]).select("doc_id", "text"))
    placed = packing.pack(packing.token_pieces(documents, _tokenizer("byte_bpe_50k.json"))).collect()
    fill = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == fill.get(row.sequence_id, 0)
        fill[row.sequence_id] = row.offset + row.length
    assert max(fill.values()) <= 2048
    assert len(fill) <= 1.02 * sum(fill.values()) / 2048 + 2
    tokenizer = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    text = dict(documents.collect())[10_007]
    ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
    own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in placed if r.doc_id == 10_007)
    assert sum(x[2] for x in own) == len(ids) and all(x[2] == 2048 for x in own[1:])
    assert all(crc32(ids[start:start + length]) == crc for _, start, length, crc in own)
    assert packing.pack(packing.token_pieces(_documents(spark, []), _tokenizer("byte_bpe_50k.json"))).count() == 0


def test_top_k_matches_full_ranking(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(220)]
    vectors += [(300 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(50)]  # ties
    odd = [(900, None), (950, [1.0, None, 0.0, 0.0]), (1000, [float("nan")] * 4), (1001, [float("inf")] * 4), (1050, [2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(5)
    ready = topk.scaled_vectors(table)
    found = topk.top_k(ready, ready.where("vec_id % 50 = 0"), k=5, block_rows=40).collect()
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in vectors}
    expected = []
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    spread = topk.top_k(ready, ready.where("vec_id % 50 = 0"), k=5, block_rows=2, cell=(1, 3))
    assert sorted(map(tuple, spread.collect())) == sorted(expected)
    few = ready.where("vec_id < 3")
    assert topk.top_k(few, few, k=5).count() == 6
    assert topk.top_k(ready.where("false"), few, k=5).count() == 0


def test_conversations_follow_quotes(spark):
    # Messages made up for this test.
    rows = [(1, 10, "When does the boat leave?"), (2, 20, "On Monday Ana wrote:\n> When does the boat leave?\n\nAt nine."),
            (3, 30, "> > When does the boat leave?\n> At nine.\nThanks!"), (4, 15, "Another matter"),
            (5, 40, ">When does  the boat leave\nAt ten, I think."), (6, 50, None), (7, 60, "> never said\nhm"), (8, None, "x"),
            (9, 70, "When does the boat leave?"), (10, 80, "> When does the boat leave?\nSee above.")]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotes.conversations(messages).collect()}
    assert found == {
        1: (1, 0, None, "When does the boat leave?"), 2: (1, 1, 1, "At nine."), 3: (1, 2, 2, "Thanks!"),
        4: (4, 0, None, "Another matter"), 5: (1, 1, 1, "At ten, I think."), 6: (6, 0, None, ""), 7: (7, 0, None, "hm"),
        9: (9, 0, None, "When does the boat leave?"), 10: (9, 1, 9, "See above.")}
    assert quotes.conversations(messages.where("false")).count() == 0


def test_replies_quote_parts_of_messages_in_interleaved_conversations(spark):
    # Messages made up for this test.
    rows = [(1, 10, "Hi all,\n\nthe ferry leaves at nine.\n\nWho brings\nthe lamps?"), (2, 11, "Is the reef open?"),
            (3, 20, "> the ferry leaves at nine.\nOK"), (4, 21, "> Is the reef open?\nOK"),
            (5, 30, "> > the ferry leaves at nine.\n> OK\nSee you there."), (6, 31, "> OK\n> > Is the reef open?\nGreat."),
            (7, 40, "> the ferry leaves at nine.\nToo early.\n\n> Who brings the lamps?\nI do."),
            (8, 50, "> Hi all,\n> this long message was sent to another list\nWhich one?"),
            (9, 60, "> > Who brings the lamps?\n> I do.\nThanks.")]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string")
    found = {r.message_id: r.parent_id for r in quotes.conversations(messages).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 1, 8: None, 9: 7}


@pytest.mark.parametrize("name, encoder", [("word_bpe_49k.json", tokens.word_encoder),
                                           ("byte_bpe_50k.json", tokens.byte_level_encoder)])
def test_words_encoded_apart_get_the_ids_of_whole_texts(name, encoder):
    encoder = encoder(_tokenizer(name))
    letters = [chr(c) for c in (*range(0x260), *range(0x2000, 0x2030))]
    # Made-up texts: every Latin letter and sign beside contractions, digits, spaces and itself.
    texts = [t for c in letters for t in (f"a{c}b {c}'s", f"x'{c}I{c}'RE", f"{c}{c} 1{c}.", f" {c}  {c} \n{c}")]
    texts += ["<|endoftext|>a", "a<|b", "é ΟΣ 中文", "", "  ", "  ".join(["tide  and\n reef, wave it's"] * 3000)]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [encoder.encode(text).tolist() for text in texts] == [found.ids for found in expected]


def test_repeated_words_are_cut_and_encoded_once(monkeypatch):
    encoder = tokens.WordEncoder(_tokenizer("word_bpe_49k.json"))
    cut = []
    monkeypatch.setattr(encoder, "words_in", lambda text, words_in=encoder.words_in: cut.append(text) or words_in(text))
    monkeypatch.setattr(tokens, "GROUP_CHARS", 5000)
    texts = ["The tide, the reef.\nIt's a wave... ", None, "", "a.,b Été,  ЖЖ reef, x", "reef " * 3000] * 50
    found = [ids.tolist() for ids in encoder.encode_all(texts)]
    assert found == [x.ids for x in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert sum(map(len, cut)) < 5000  # of 750,000 characters


def test_byte_level_words_are_cut_and_encoded_once(monkeypatch):
    encoder = tokens.ByteLevelEncoder(_tokenizer("byte_bpe_50k.json"))
    cut = []
    monkeypatch.setattr(encoder, "words_in", lambda text, words_in=encoder.words_in: cut.append(text) or words_in(text))
    monkeypatch.setattr(tokens, "GROUP_CHARS", 5000)
    monkeypatch.setattr(tokens, "PART_CHARS", 3000)
    texts = ["The tide, the reef.\nIt's a wave... ", None, "", "a.,b Été,  ЖЖ reef, x", "reef " * 3000] * 50
    found = [ids.tolist() for ids in encoder.encode_all(texts)]
    assert found == [x.ids for x in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert sum(map(len, cut)) < 5000  # of 750,000 characters


def test_byte_level_ids_do_not_depend_on_white_space_around_words():
    encoder = tokens.ByteLevelEncoder(_tokenizer("byte_bpe_50k.json"))
    # Made-up texts: all runs of three of these, also the characters that the encoder uses as marks.
    signs = [" ", "\n", "\t", "\xA0", "\u3000", "\x1c", "a", "Ж", ",", "'s", "<|endoftext|>", "<|", "\uE000", "\uE001"]
    texts = [f"{before}{''.join(run)}{after}" for run in product(signs, repeat=3)
             for before, after in (("", ""), ("tide ", " reef"), ("tide, ", "  reef"))]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == [found.ids for found in expected]
