"""Profiles of texts that hold very many different letter triples."""

import numpy as np
import pyarrow as pa

from tickgrid.llm import language_id


def bundle(profiles, text):
    """The unit vector of a text, triple by triple."""
    out = np.zeros(language_id.DIMENSIONS)
    for word in text.lower().split():
        points = [0, *(ord(c) if c.isalpha() else 0 for c in word), 0]
        for a, b, c in zip(points, points[1:], points[2:], strict=False):
            if b:
                out += np.roll(profiles.letter(a), 2) * np.roll(profiles.letter(b), 1) * profiles.letter(c)
    return out / (np.linalg.norm(out) or 1)


def test_vectors_equal_a_plain_sum_over_triples():
    draw = np.random.default_rng(3)
    # Random letters made up for this test: one long text without spaces, and many short ones.
    long = "".join(map(chr, draw.integers(0x4E00, 0x9F00, 6000)))
    texts = [long, None, "", "12 !", "One two, two THREE.", *("ab cd " * k + long[k : k + 9] for k in range(300))]
    profiles = language_id.Profiles()
    got = profiles.vectors(pa.array(texts))
    assert got.shape == (len(texts), language_id.DIMENSIONS)
    for k in (0, 1, 2, 3, 4, 5, 100, 304):
        assert np.allclose(got[k], bundle(profiles, texts[k] or ""), atol=1e-5)
