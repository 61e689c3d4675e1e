import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from featurelab.llm import alignment
from featurelab.llm.tokens import ByteTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["The quick brown fox jumps over antidisestablishmentarianism.", "  two  spaces\tand\n\nlines ", "größere Übergrößen 你好 👩‍👩‍👧 naïve", None, "", " ", "▁x",
         "a <|endoftext|> b <s> </s> <0x0A>", "The quick brown fox", "The quick brown fox", "\0x", "ab" * 3000, " " * 300 + "x", "é   x"]


def by_hand(texts):
    """Groups and links of each text, token by token."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = alignment.BytePair(FOLDER).bytes
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        parts_a = [plain[i] for i in a]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            out.append((0, 0, [], []))
            continue
        ends = [[sum(map(len, parts[:k + 1])) for k in range(len(parts))] for parts in (parts_a, parts_b)]
        groups, before = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, stop) if before < e <= end] for ids, stop in zip((a, b), ends)])
            before = end
        out.append((len(a), len(b), groups, [(g[0][-1], g[1][-1]) for g in groups]))
    return out


@pytest.mark.parametrize("frequent", [0, 5, 500_000])
def test_groups_and_links_equal_those_found_token_by_token(documents, frequent):
    want = by_hand(TEXTS)
    times = Counter(link for row in want for link in row[3])
    best = Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    rows = {r.doc_id: r for r in alignment.score_links(alignment.align(documents(list(enumerate(TEXTS))), FOLDER), frequent).collect()}
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, len(groups), shown), TEXTS[i]
        assert (row.n_best, row.count_sum) == (sum(times[link] == best[link[1]] for link in links), sum(times[link] for link in links))


def test_empty_tables_and_repeated_rows(documents):
    assert alignment.score_links(alignment.align(documents([]), FOLDER)).collect() == []
    rows = alignment.score_links(alignment.align(documents([(1, "same text"), (1, "same text"), (None, "same text")]), FOLDER)).collect()
    assert len(rows) == 3 and len({r.count_sum for r in rows}) == 1 and rows[0].count_sum == 3 * rows[0].n_groups


def test_a_million_spaces_are_encoded():
    texts = [" " * 1_000_000 + "x"]
    n_a, n_b, n_groups, *_ = alignment.align_texts(texts, FOLDER)
    assert n_a[0].as_py() > 1 and n_b[0].as_py() > 1 and n_groups[0].as_py() >= 1


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "x" + "\n" * 1_000_000])
def test_very_long_white_space_encodes_as_in_the_library(text):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert np.frombuffer(ByteTokenizer(FOLDER).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
