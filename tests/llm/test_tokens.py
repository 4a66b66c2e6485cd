"""Ids put together from words must be those of the whole text."""

import random

import pyarrow as pa

from streamlens.llm.tokens import encoder, vocabulary

#: Made up for the test: characters at which split patterns differ.
ODD = "aZé9,.'s  \n\t_²ß日”“́\xa0　 \x1c\x0b-&lt×÷\x85\x00\x7f"


def check(texts):
    own = encoder(vocabulary())
    whole = [e.ids for e in own.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    ids, stops = own.encode(pa.array(["before", *texts], pa.string()).slice(1))
    assert [ids[a:b].tolist() for a, b in zip(stops, stops[1:])] == whole


def test_ids_of_words_are_those_of_the_text():
    draw = random.Random(1)
    check(["".join(draw.choice(ODD) for _ in range(30)) for _ in range(20_000)])


def test_null_empty_and_control_texts():
    check([None, "", "a<|endoftext|>b c", " ", "it's  we'll", None])
    check([None])
    check([])
