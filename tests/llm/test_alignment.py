import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeloom.llm.alignment import token_alignment
from changeloom.llm.subwords import byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """The same counts from whole texts, token by token."""
    tokenizer, pieces, own = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), byte_alphabet()
    tokenizer.encode_special_tokens = True

    def piece(k):
        name = pieces.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(k) else name.replace("▁", " ").encode()

    found, held = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        spelled = [bytes(own[c] for c in tokenizer.id_to_token(k)) for k in a], [piece(k) for k in b]
        groups = []
        if text and b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
            ends = [set(), set()]
            for side in (0, 1):
                at = 0
                for part in spelled[side]:
                    at += len(part)
                    ends[side].add(at)
            sides = []
            for ids, parts in zip((a, b), spelled):
                at, open_group, own_groups = 0, [], []
                for k, part in zip(ids, parts):
                    at += len(part)
                    open_group.append(k)
                    if at in ends[0] & ends[1]:
                        own_groups.append(open_group)
                        open_group = []
                sides.append(own_groups)
            groups = list(zip(*sides))
        links = [(x, y) for one, other in groups for x in one for y in other]
        held.update(set(links))
        found.append((groups, links))
    most = Counter()
    for (x, _), count in held.items():
        most[x] = max(most[x], count)
    rows = []
    for groups, links in found:
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        sizes = (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links))
        scores = (sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links))
        rows.append((*sizes, *scores, hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    return rows


ODD = ["a  b", " lead", "trail  ", "tab\tand\nline\r\n x", "café au lait", "no  break", "▁ mark", "ﬁne ligature", "漢字 　x", "<|endoftext|> <s>", "\x00 zero", "é x", "end  ", " ", " "]


def test_alignment_equals_a_plain_one(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + [(None, t) for t in ODD] + [(None, ODD[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "pair").repartition(3)
    found = [tuple(r) for r in token_alignment(table, *PATHS, id_col="pair").collect()]
    expected = [(k, *own) for (k, _), own in zip(rows, plain_alignment([t for _, t in rows]))]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_texts_without_tokens(spark, docs, empty):
    assert token_alignment(empty, *PATHS).count() == 0
    blank = token_alignment(docs.filter("text is null or text = ''"), *PATHS).collect()
    assert {tuple(r)[1:] for r in blank} == {(0, 0, 0, 0, 0, 0, "")}


def test_a_closing_space_has_its_token(spark):
    texts = ["end ", "one two. ", "end", "a\nb "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in token_alignment(table, *PATHS).collect())
    assert found == [(k, *own) for k, own in enumerate(plain_alignment(texts))]
    assert all(row[1] for row in found)
