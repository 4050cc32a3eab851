"""Token alignment against a version that walks through the tokens of one text at a time."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from haulage.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["tokenizer", "alignment,", "(x)", "naïve", "日本語の文", "👍🏽", "3.14159", "\n\n", " ", "<s>", "<|endoftext|>", "don't"]
    out = [(i, " ".join(rng.choices(words, k=rng.randint(1, 200)))) for i in range(30)]
    out += [(30, None), (31, ""), (32, " "), (33, "  a  b  "), (34, "x" * 3000), (35, "a▁b"), (36, "a\x00b\tc\r\n"), (36, "again"), (None, "no id")]
    return out


def walked(rows, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    coder, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    coder.encode_special_tokens = True
    spelling = alignment.ByteLevelCoder(paths[0]).spelling
    aligned, counts = [], Counter()
    for i, text in rows:
        a = coder.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelt = [spelling[x] for x in a], [
            bytes([int(p[3:5], 16)]) if pieces.is_byte(x) else p.replace("▁", " ").encode() for x in b for p in [pieces.id_to_piece(x)]
        ]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            aligned.append((i, 0, 0, [], Counter()))
            continue
        groups, ends = [([], [])], [0, 0]
        rest = [list(zip(ids, map(len, s))) for ids, s in zip((a, b), spelt)]
        while rest[0] or rest[1]:
            side = 0 if ends[0] <= ends[1] and rest[0] else 1
            token, size = rest[side].pop(0)
            groups[-1][side].append(token)
            ends[side] += size
            if ends[0] == ends[1]:
                groups.append(([], []))
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        aligned.append((i, len(a), len(b), groups[:-1], links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for i, n_a, n_b, groups, links in aligned:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            i, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if counts[p] == highest[p[0]]),
            sum(n * counts[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("part_bytes, common_pairs", [(1 << 16, 1 << 18), (40, 20)])
def test_groups_and_pair_counts_match_a_walk_through_the_tokens(spark, rows, paths, part_bytes, common_pairs):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, pair string")
    found = alignment.align_tokens(docs, *paths, part_bytes=part_bytes, common_pairs=common_pairs).drop("pairs").collect()
    assert Counter(map(tuple, found)) == Counter(walked(rows, paths))


def test_joining_fragments_is_associative(paths):
    import numpy as np

    known = alignment.Vocabularies(*paths)
    rng = np.random.default_rng(2)
    for _ in range(50):
        ends = [np.unique(np.append(rng.integers(1, 60, 25), 60)) for _ in range(2)]
        tokens = alignment.Tokens(*(x for e in ends for x in (rng.integers(0, 9, len(e)).astype(np.uint32), e)))
        cuts = [0, *sorted(rng.integers(1, 60, 2)), 60]
        x, y, z = (alignment.Fragment.of(tokens.between(a, b), known) for a, b in zip(cuts, cuts[1:]))
        left, right, whole = x.join(y, known).join(z, known), x.join(y.join(z, known), known), alignment.Fragment.of(tokens, known)
        assert left.stored() == right.stored() == whole.stored()


def test_no_documents(spark, paths):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
