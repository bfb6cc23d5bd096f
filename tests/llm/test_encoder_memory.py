"""A worker gives up an encoder that no task uses any more."""

import time
from types import SimpleNamespace

from ledgerloom.llm import tokens
from ledgerloom.llm.queries import tokenizer_file


def test_an_unused_encoder_is_given_up(monkeypatch):
    monkeypatch.setattr(tokens, "KEEP_SECONDS", 1, raising=False)
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = SimpleNamespace(value=f.read())
    assert tokens.worker_encoder(definition) is tokens.worker_encoder(definition)
    time.sleep(2)
    assert not tokens._encoders
