import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from changeloom.llm.subwords import byte_level, word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = "aeioust ÄéßİΣσñ'’.,-_019²½\n\t éж漢🙂#|<>"


def made_words(count=3000):
    """Made-up words in several scripts, with names of special tokens among them."""
    draw = random.Random(3)
    words = ["".join(draw.choice(LETTERS) for _ in range(draw.randrange(1, 14))) for _ in range(count)]
    words = [w.translate({32: None, 9: None, 10: None}) or "x" for w in words]
    return [*words, "<|endoftext|>", "a<|startoftext|>b", "it's", "ΑΣ", "x" * 5000, "é" * 3000]


def test_words_get_the_ids_of_the_tokenizer():
    path, words = os.path.join(FOLDER, "word_bpe_49k.json"), made_words()
    ids, starts = word_encoder(path).encode(pa.array(words, pa.large_string()))
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == expected
    assert [len(part) for part in word_encoder(path).encode(pa.array([], pa.large_string()))] == [0, 1]


def test_byte_level_texts_get_the_ids_of_the_tokenizer():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [" " + " ".join(made_words()[k : k + 50]) for k in range(0, 3000, 50)] + ["a  b \n\n c\t", "<|endoftext|>"]
    encoding, spelled = byte_level(path)
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoding.encode_ordinary(text) == expected.ids
        assert b"".join(spelled[k] for k in expected.ids) == text.encode()
