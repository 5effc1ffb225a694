"""Pre-tokenize text into words for byte-pair encoding, as specified by a tokenizer file."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# The regex implied by the ``ByteLevel`` pre-tokenizer in a tokenizer file.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WHITESPACE_PATTERN = regex.compile(r"\s+")
_BEYOND_LATIN_PATTERN = regex.compile(r"[^\x00-\N{LATIN SMALL LETTER H WITH CARON}]")


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes are unchanged; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


CHAR_TO_BYTE = _build_byte_alphabet()


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return bytes(CHAR_TO_BYTE[char] for char in token)


class WordSplitter:
    """Pre-tokenizer that keeps added tokens intact and normalises and splits the remaining text."""

    def __init__(self, config: dict):
        self._normalisers = [
            _build_normaliser(s)
            for s in _flatten_steps(config["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_split_pattern(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        for token in config["added_tokens"]:
            unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
            if any(
                token[option] for option in unsupported_options
            ) or self._word.fullmatch(token["content"]):
                raise ValueError(f"Unsupported added token {token}")
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._format_rules = Tokenizer.from_str(json.dumps(config | empty_model))

    def __call__(self, text: str) -> list[str]:
        words = []
        for index, segment in enumerate(self._added.split(text)):
            words += [segment] if index % 2 else self._ordinary_words(segment)
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_is_unicode_version_sensitive, set(_BEYOND_LATIN_PATTERN.findall(text)))
        ):
            return self._words_by_format_tables(text)
        for normalise in self._normalisers:
            text = normalise(text)
        return self._word.findall(text)

    def _words_by_format_tables(self, text: str) -> list[str]:
        """Split using the ``tokenizers`` library's Unicode tables. This is several times slower."""
        tokenizer = self._format_rules
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        return [spelled_bytes(token).decode() for token, _ in pre_tokens]


def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether a character's normalisation or category may vary by Unicode version."""
    is_symbol = unicodedata.category(
        character
    ) == "So" and not unicodedata.decomposition(character)
    return unicodedata.ucd_3_2_0.category(character) == "Cn" and not is_symbol


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return step[children_key] if step["type"] == "Sequence" else [step]


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # ``tokenizers`` lowercases each character independently, so never emits a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_whitespace
    raise ValueError(f"Unsupported normaliser {step}")


def _collapse_whitespace(text: str) -> str:
    text = text.replace("\n", " ")
    # Space is the only printable whitespace character, so most texts can skip the regex.
    return (
        text
        if text.isprintable() and "  " not in text
        else _WHITESPACE_PATTERN.sub(" ", text)
    )


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer {steps}")
