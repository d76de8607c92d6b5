"""Read subword pieces from public tokenizer vocabularies.

All formats are normalised to byte strings, with a leading space on pieces that start a word.
"""

import base64
import json
from collections.abc import Iterable
from pathlib import Path

import sentencepiece


def read_pieces(path: str) -> set[bytes]:
    """Read the pieces from a ``.txt`` (WordPiece), ``.json``, ``.tiktoken`` or ``.model`` file.

    Raises:
        ValueError: if the format is unsupported or the vocabulary uses end-of-word markers.
    """
    file = Path(path)
    match file.suffix:
        case ".txt":
            return parse_wordpiece_tokens(file.read_text(encoding="utf-8").split())
        case ".json":
            return _tokenizer_pieces(json.loads(file.read_text(encoding="utf-8")))
        case ".tiktoken":
            return set(map(base64.b64decode, file.read_bytes().split()[::2]))
        case ".model":
            return _sentence_pieces(
                sentencepiece.SentencePieceProcessor(model_file=str(file))
            )
    raise ValueError(f"{path} is in no known vocabulary format")


def parse_wordpiece_tokens(
    tokens: Iterable[str], subword_prefix: str = "##"
) -> set[bytes]:
    """Convert WordPiece tokens to pieces. ``subword_prefix`` marks tokens that continue a word."""
    return {
        (
            token[len(subword_prefix) :]
            if token.startswith(subword_prefix)
            else " " + token
        ).encode()
        for token in tokens
    }


def _tokenizer_pieces(tokenizer: dict) -> set[bytes]:
    model = tokenizer["model"]
    is_byte_level = (tokenizer["pre_tokenizer"] or {}).get("type") == "ByteLevel"
    if model["type"] != "WordPiece" and not (model["type"] == "BPE" and is_byte_level):
        raise ValueError(
            "only WordPiece and byte-level vocabularies mark the starts of words"
        )
    tokens = set(model["vocab"]) - {
        added["content"] for added in tokenizer["added_tokens"]
    }
    if model["type"] == "WordPiece":
        return parse_wordpiece_tokens(tokens, model["continuing_subword_prefix"])

    # Byte-level BPE maps printable bytes to themselves, and the rest to code points from U+0100.
    printable = [
        code for code in range(256) if chr(code).isprintable() and chr(code) != " "
    ]
    non_printable = [code for code in range(256) if code not in printable]
    byte_decoder = dict(enumerate(non_printable, start=256))
    return {token.translate(byte_decoder).encode("latin-1") for token in tokens}


def _sentence_pieces(model: sentencepiece.SentencePieceProcessor) -> set[bytes]:
    def decode_piece(piece_id: int) -> bytes:
        token = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(token.strip("<>"), 16)])
        return token.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    piece_ids = range(model.get_piece_size())
    return {
        decode_piece(i)
        for i in piece_ids
        if not (model.is_control(i) or model.is_unknown(i))
    }
