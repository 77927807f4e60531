"""Load pretrained tokenizers from files on the driver so they can be sent to tasks."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

# The pattern that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZER_REGEX = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Tokenizer:
    """The bytes of each token id, and a factory that creates an encoder inside a task.

    The encoder adds no special tokens and treats special token strings as plain text. Its output decodes to a space
    followed by the input text.
    """

    token_bytes: Sequence[bytes]
    start: Callable[[], Callable[[str], Sequence[int]]]


def load_byte_level_bpe(path: str | Path) -> Tokenizer:
    """Load a byte-level BPE from a ``tokenizers`` JSON file. Encodes with ``tiktoken``, which is four times as fast."""
    config_json = Path(path).read_text("utf-8")
    config = json.loads(config_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    vocab = model["vocab"]
    merge_ids = [
        vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)]
        for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids in {path} don't follow the order of its merges")
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)
    }
    special_tokens = {token["content"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in vocab.items()
        if token not in special_tokens
    }
    id_to_bytes = {token_id: token for token, token_id in ranks.items()}

    def create_encoder() -> Callable[[str], Sequence[int]]:
        encoding = tiktoken.Encoding(
            "byte_level",
            pat_str=_PRETOKENIZER_REGEX,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode(text: str) -> Sequence[int]:
            try:
                return encoding.encode_to_numpy(" " + text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine fails on about a million consecutive whitespace characters, so fall back to
                # the slower tokenizers library.
                fallback_tokenizer = tokenizers.Tokenizer.from_str(config_json)
                fallback_tokenizer.encode_special_tokens = True
                return fallback_tokenizer.encode(
                    " " + text, add_special_tokens=False
                ).ids

        return encode

    return Tokenizer(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        create_encoder,
    )


def load_sentencepiece(path: str | Path) -> Tokenizer:
    """Load a SentencePiece model, which adds the leading space itself."""
    model_proto = Path(path).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return Tokenizer(
        [get_token_bytes(token_id) for token_id in range(model.get_piece_size())],
        lambda: sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode,
    )
