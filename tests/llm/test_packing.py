import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewatch.llm.packing import best_fit_decreasing, encoding, pack, token_ids


def test_sequences_hold_every_token_once(spark, make_docs, corpus):
    texts = [*corpus, "Numbers 12 and <|endoftext|> in a text's middle  \n\n x", "word " * 700]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(spark, make_docs(texts), window=256).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.length and zlib.crc32(ids.astype("<u4").tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id].append((r.start, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in want.items():
        assert sum((p for _, p in sorted(pieces[i])), []) == ids
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [0, *ends[:-1]] == [o for o, _ in sorted(parts)] and ends[-1] <= 256
    total = sum(map(len, want.values()))
    assert len(sequences) <= total / 256 * 1.05 + 1


def test_best_fit_takes_the_tightest_window():
    number, offset = best_fit_decreasing(np.array([7, 6, 3, 4, 10]), 10)
    assert number.tolist() == [1, 2, 1, 2, 0] and offset.tolist() == [0, 0, 7, 6, 0]


def test_no_documents_no_sequences(spark, make_docs):
    assert pack(spark, make_docs(["a"]).where("false")).count() == 0


def test_very_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_000_000 + "b", " " * 60_000, "x" + " \n\t" * 20_000 + "y  z", "　" * 50_000 + "w" + "\n" * 50_001):
        assert token_ids(text, encoding(folder)) == tokenizer.encode(text, add_special_tokens=False).ids
