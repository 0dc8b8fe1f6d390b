import random

from smogline.llm.suffix_array import suffix_array


def test_against_sorting():
    r = random.Random(11)
    texts = ["", "a", "aaaa", "banana", "mississippi", "graindraining", "abab" * 9, "zyx", "\x00\x00a\x00"]
    texts += ["".join(r.choice("abc"[: r.randint(1, 3)]) for _ in range(r.randint(1, 40))) for _ in range(4000)]
    texts += ["".join(r.choice("abcdefgh") for _ in range(900)) * 2]
    for text in texts:
        assert suffix_array(text.encode()) == sorted(range(len(text)), key=lambda i: text[i:]), text
