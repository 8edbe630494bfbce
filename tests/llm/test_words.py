import pyarrow as pa

from gridtally.llm import words


def test_words_and_windows_match_plain_splitting(monkeypatch):
    texts = ["a b  c", None, "", " \t", "b a b a b", "b", "é x \x0by", "a b a b a b a b"]
    monkeypatch.setattr(words, "SLICE_BYTES", 9)
    found, windows = [], []
    for part in words.slices(pa.array(texts)):
        hashes, starts = part.windows(3)
        for i in range(part.texts):
            own = range(part.bounds[i], part.bounds[i + 1])
            found.append([bytes(part.data[part.start[w]:part.end[w]]) for w in own])
            windows.append([h for h, s in zip(hashes.tolist(), starts) if s in own])
    plain = [(t or "").encode().split() for t in texts]
    assert found == plain
    named = {}
    for text, hashes in zip(plain, windows):
        runs = [tuple(text[i:i + 3]) for i in range(len(text) - 2)]
        assert len(runs) == len(hashes)
        for run, h in zip(runs, hashes):
            assert named.setdefault(run, h) == h
    assert len(set(named.values())) == len(named)
