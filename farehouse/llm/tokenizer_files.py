"""Tokenizer definitions, read once on the driver and sent to executors as JSON strings."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer


@dataclass
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file."""

    definition: str

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read the file at ``path``. A bare file name is looked up in ``$TOKENIZER_DIR``."""
        if not os.path.dirname(path):
            path = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        return cls(Path(path).read_text(encoding="utf-8"))

    def settings(self) -> dict:
        """Parse the JSON definition into a dict."""
        return json.loads(self.definition)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The ``Tokenizer`` instance, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __reduce__(self):
        return type(self), (self.definition,)
