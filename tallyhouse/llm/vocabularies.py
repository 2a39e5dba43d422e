"""Helpers for locating and reading tokenizer files. Only the driver needs access to the files."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}
