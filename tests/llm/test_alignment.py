"""Token overlaps of two tokenizers against their libraries, text by text."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from eventide.llm import alignment

# made-up texts with white space, marks and characters where the tokenizers differ
ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b", "a  日", "a\n b", "a\n  b", "a\t\tb ", "x▁y", "▁ a", "<|endoftext|> <s> <0x41>", "don't it's",
       "\x1c a \x85 b", "a\xa0 b　c", "éa日本語 ですか", "\x00 a", "🙂🙃 🙂", "the same words again", "the same words again", "word " * 500]


def tokens(folder):
    import sentencepiece
    import tokenizers
    side_a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    side_a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
    side_b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def both(text):
        a = [(n, bytes(byte_of[c] for c in side_a.id_to_token(n))) for n in side_a.encode(" " + text, add_special_tokens=False).ids]
        b = [(n, bytes([int(side_b.id_to_piece(n)[3:5], 16)]) if side_b.is_byte(n) else side_b.id_to_piece(n).replace("▁", " ").encode())
             for n in side_b.encode(text)]
        return a, b
    return both


def spans(side):
    at, out = 0, []
    for n, piece in side:
        out.append((n, at, at + len(piece)))
        at += len(piece)
    return out


def expected(texts, both):
    found = []
    for text in texts:
        a, b = both(text) if text else ([], [])
        whole = (" " + text).encode() if text else None
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(([], [], [], ""))
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(n) for n, s, e in side if lo <= s < hi) for side in (a, b)] for lo, hi in zip([0, *ends], ends)]
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        found.append((a, b, links, ";".join(map("|".join, groups))))
    count = Counter(pair for _, _, links, _ in found for pair in links)
    most = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links), sum(count[p] == most[p[1]] for p in links),
             sum(count[p] for p in links), sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in found]


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_alignment_equals_the_libraries(spark, data_dir, block_bytes):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("text").limit(60).collect() if len(r.text) < 4000]
    df = spark.createDataFrame([(n, x, "clash") for n, x in enumerate(texts)], "doc_id long, text string, block string")
    tokenizers = alignment.read_tokenizers(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = {r.doc_id: r for r in alignment.align_tokens(df, tokenizers, block_bytes=block_bytes).collect()}
    assert len(found) == len(texts) and found[0].block == "clash"
    for n, facts in enumerate(expected(texts, tokens(folder))):
        r = found[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == facts, texts[n]
    assert alignment.align_tokens(df.limit(0), tokenizers).count() == 0
