import os
import random
import timeit

import pytest
from tokenizers import Tokenizer

from larder.llm.bpe import codec, encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_ids_equal_the_library(library):
    with open(FILE, encoding="utf-8") as f:
        own = codec(f.read())
    letters = "ab th ein  \n\t'sre.,!<|endoftext|>日é½²\x1c\x1f  \u0085ÀǅͅⅧ٣😀"
    rng = random.Random(2)
    texts = ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["<|endoftext|>x <|endoftext|>", "ab" * 3000, "z" * 5000, *library.get_vocab()][:9000]
    for text in texts:
        assert own.encode_text(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows_round_trip(odd_documents, library):
    rows = encode(odd_documents, "doc_id", "text", FILE).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert r.decoded == texts[r.doc_id]
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
    assert encode(odd_documents.limit(0), "doc_id", "text", FILE).count() == 0


def test_time_grows_with_the_length_of_a_piece():
    with open(FILE, encoding="utf-8") as f:
        own = codec(f.read())
    letters = random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=160_000)

    def seconds(size):
        piece = "".join(letters[:size])
        return min(timeit.repeat(lambda: own.piece(piece), number=1, repeat=3))

    own.piece("".join(letters))
    assert seconds(160_000) < 12 * seconds(20_000)
