"""Token alignment against byte ranges compared one by one, with the tokenizers' own ids."""

from __future__ import annotations

import os
from base64 import b64decode
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kinetiq.llm import token_alignment as module
from kinetiq.llm.token_alignment import link_counts, token_alignment, usual_links

SCHEMA = "doc_id long, text string, groups int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_hand(files):
    one, two = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    with open(files[0].replace(".json", ".tiktoken"), "rb") as ranks:  # the same vocabulary as bytes
        byte_pieces = {int(i): b64decode(piece) for piece, i in map(bytes.split, ranks)}

    def spans(pieces):
        at = 0
        for i, piece in pieces:
            yield i, at, at + len(piece)
            at += len(piece)

    def align(text):
        """The groups of one text as lists of ids."""
        if not text:
            return []
        whole = b" " + text.encode()
        a = [(i, byte_pieces[i]) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i in two.encode(text) for p in [two.id_to_piece(i)]]
        if not b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            return []
        a, b = list(spans(a)), list(spans(b))
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            groups.append(tuple([i for i, x, y in side if start <= x and y <= end] for side in (a, b)))
            start = end
        return groups

    return align


def expected(rows, align):
    groups = [align(r[1]) for r in rows]
    links = [Counter((a, b) for ours, theirs in g for a in ours for b in theirs) for g in groups]
    texts = Counter(pair for c in links for pair in c)
    most = {}
    for (a, _), n in texts.items():
        most[a] = max(most.get(a, 0), n)
    out = []
    for row, g, c in zip(rows, groups, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        best = sum(n for (a, b), n in c.items() if texts[a, b] == most[a])
        sizes = sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g)
        out.append((row[0], *sizes, written, sum(c.values()), best, sum(n * texts[p] for p, n in c.items())))
    return sorted(out, key=str)


def aligned(df, files):
    rows = token_alignment(df, *files)
    return sorted((tuple(r) for r in usual_links(rows, link_counts(rows)).collect()), key=str)


ROWS = [
    (1, "The quick brown fox, and the lazy dog's tail.", 1), (1, "The quick brown fox, and the lazy dog's tail.", 1),
    (2, None, 1), (3, "", 1), (None, "No id here", 1), (4, " ", 1), (5, "two  spaces   and \n lines\n\n  deep \t tabs ", 1),
    (6, "Größe été 中文字符 🙂🙃 ñandú", 1), (7, "<|endoftext|> </s> <s> <unk> <0x41>", 1), (8, "a▁b is not a space", 1),
    (9, "x" * 3000, 1), (10, "ab" * 3000, 1), (11, "\x00 null   wide spaces \x1c .", 1), (12, "'s 'll I'm 12345 ---===", 1),
]


def test_aligns_like_byte_ranges_and_counts_links(table, files, by_hand):
    assert aligned(table(ROWS, SCHEMA), files) == expected(ROWS, by_hand)
    assert aligned(table([], SCHEMA), files) == []


def test_a_large_table_of_links_changes_nothing(table, files, by_hand, monkeypatch):
    monkeypatch.setattr(module, "BROADCAST_LINKS", 0)
    assert aligned(table(ROWS, SCHEMA), files) == expected(ROWS, by_hand)


def test_other_tokenizers_are_refused(files):
    with pytest.raises(ValueError, match="byte-level"):
        module.ByteLevel(os.path.join(os.path.dirname(files[0]), "word_bpe_49k.json"))
