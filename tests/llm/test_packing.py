import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from gridtally.llm.packing import best_fit, pack_documents, token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
SCHEMA = "doc_id long, text string, length string, piece string"


def test_best_fit_takes_the_tightest_open_bin():
    rng = random.Random(3)
    lengths = np.array([rng.randint(1, 64) for _ in range(500)] + [64, 64, 1])
    bins, offsets = best_fit(lengths, 64)
    room = []
    for length, chosen, offset in zip(lengths, bins, offsets):
        fits = [r for r in room if r >= length]
        if not fits:
            room.append(64)
            assert chosen == len(room) - 1
        else:
            assert room[chosen] == min(fits)
        assert offset == 64 - room[chosen]
        room[chosen] -= length


def test_packed_documents_hold_all_tokens_without_gaps(spark):
    texts = ["plain words here", "", None, "two  spaces", "line \n break\n\n x", " lead", "trail ", "  nb  sp",
             "don't stop", "<|endoftext|> a<|endoftext|>", "tab\there", "x" * 9000, "word and " * 3000, "naïve été 日本 🙂",
             "w " * 2047, "plain words here"]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), PATH + ".tiktoken", 2048).collect()
    tokenizer = Tokenizer.from_file(PATH + ".json")
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        mine = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 2048)))
        assert all(r.length == 2048 for r in mine[1:]) and sum(r.length for r in mine) == len(ids)
        at = 0
        for r in mine:
            part = ids[at:at + r.length]
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += r.length
    for taken in places.values():
        at = 0
        for offset, length in sorted(taken):
            assert offset == at
            at += length
        assert at <= 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH + ".tiktoken").collect() == []


def test_very_long_runs_have_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(PATH + ".json")
    for text in ("a" + " " * 2_000_000 + "b", "x" * 2_000_000, "\n" * 1_500_000):
        assert token_ids(PATH + ".tiktoken", text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
