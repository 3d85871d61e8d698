"""Credential detection using known patterns and a compression-based novelty score.

Names, words and placeholders compress well given the surrounding code and a dictionary of common
identifiers. A generated secret takes about one byte per character regardless of context. Strings
in a sensitive context are therefore reported if they add about that much to a Zstandard frame.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.corpus import make_text_udf, valid_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")
PLACEHOLDER = "<redacted>"
MIN_NOVELTY = 0.75
CONTEXT_CHARS = 512

# Common words in code and configuration identifiers.
IDENTIFIERS = tuple(
    """abstract access account adapter address admin algorithm api application argument array
    attribute authentication authorization backend base bearer bucket buffer builder cache callback
    certificate change changeme channel class client cluster config configuration connection
    constant container content context controller cookie create credentials current custom data
    database decode default delete description development device directory document domain dummy
    element enabled encode encrypted encryption endpoint environ environment error example exception
    expiration expires factory field file filter format from function generate generator get global
    handler hash header helper here host identifier identity index initialize input insert instance
    interface internal invalid item key label length list load local localhost login manager message
    method middleware missing model module name namespace number object options output parameter
    params parser password path placeholder policy prefix primary private process production profile
    project properties provider public query random read redacted reference refresh region registry
    replace repository request required reset resolver resource response result sample schema secret
    secure security server service session settings signature signing source staging state storage
    store string system template test timeout token type undefined update user username validate
    validator value variable verify version with your 0123456789
    abcdefghijklmnopqrstuvwxyz""".split()
)
# Prepended to every frame. Zstandard stores short frames uncompressed, making all text look novel.
_PREAMBLE = " ".join(IDENTIFIERS)

# Base patterns: a value assigned to a sensitive name, a cloud access key id, a long hex string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Sensitive contexts: text shortly after a keyword on the same line, a password in a URL, and the
# body of a private key.
_MAX_KEYWORD_DISTANCE = 80
_KEYWORD_REGEX = r"auth|bearer|credential|key|pass(?:w|phrase|\b)|pwd|secret|session|signature|token|webhook"
_KEYWORD_PATTERN = re.compile(_KEYWORD_REGEX, re.IGNORECASE | re.ASCII)
_AFTER_KEYWORD_PATTERN = re.compile(
    rf"(?:{_KEYWORD_REGEX})[a-z0-9_]*([^\n]*)", re.IGNORECASE | re.ASCII
)
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
_PRIVATE_KEY_PATTERN = re.compile(r"PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END")
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/][A-Za-z0-9+/_.~!#$%^*-]{10,}[A-Za-z0-9+/]=*"
)
# Generated strings switch often between lowercase, uppercase and digits. This distinguishes them
# from rare words, which may compress just as poorly.
_CHAR_TRANSITION_PATTERN = re.compile(
    r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
)
_CHARS_PER_TRANSITION = 8

_PREFILTER_REGEX = rf"(?i:{_KEYWORD_REGEX})|://|AKIA|[0-9a-f]{{24}}"
_FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint>>"


class Finding(NamedTuple):
    """A detected secret's span in code points and novelty in compressed bytes per character.

    `match_start` is where the full match begins: the name for an assignment, otherwise `start`.
    """

    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def find_secrets(
    documents: DataFrame,
    identifiers: Iterable[str] = IDENTIFIERS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, as `Finding` structs sorted by start and kind.

    Base kinds are reported regardless of novelty and may overlap. A `novel` span is a string in a
    sensitive context that scores at least `min_novelty` and is not contained in a base span. Null
    text is treated as empty. Each row is scanned independently and in full. Other columns are
    ignored.
    """
    scan_udf = make_text_udf(
        partial(_build_findings_array, tuple(identifiers), min_novelty), _FINDINGS_TYPE
    )
    return documents.select("doc_id", scan_udf(valid_text()).alias("findings"))


def redacted_text(
    identifiers: Iterable[str] = IDENTIFIERS, min_novelty: float = MIN_NOVELTY
) -> Column:
    """Return `text` with one placeholder per contiguous run of findings, or unchanged if none."""
    redact_udf = make_text_udf(
        partial(_redact_batch, tuple(identifiers), min_novelty), "string"
    )
    return F.coalesce(redact_udf(valid_text()), "text")


class SecretScanner:
    """Scans texts for secrets, reusing a compressor primed with identifiers in common casings."""

    def __init__(
        self, identifiers: Iterable[str] = IDENTIFIERS, min_novelty: float = MIN_NOVELTY
    ):
        snake = "_".join(identifiers)
        casings = [
            snake.title().replace("_", ""),
            snake.upper(),
            snake.replace("_", "-"),
            snake,
        ]
        dictionary = zstandard.ZstdCompressionDict(
            "\n".join(casings).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Finding]:
        def make_finding(kind: str, match: re.Match, group: int = 0) -> Finding:
            span = match.span(group)
            return Finding(kind, *span, self.novelty(text, *span), match.start())

        findings = [
            *(
                make_finding("assign", m, 2)
                for m in _ASSIGNMENT_PATTERN.finditer(text)
                if len(m[2]) >= _MIN_ASSIGNED_LENGTH
            ),
            *(
                make_finding("access", match)
                for match in _ACCESS_KEY_PATTERN.finditer(text)
            ),
            *(make_finding("hex", match) for match in _HEX_PATTERN.finditer(text)),
        ]
        findings.sort(key=lambda f: f.start)
        starts = [finding.start for finding in findings]
        max_ends = list(
            accumulate((finding.end for finding in findings), max, initial=0)
        )
        for start, end in set(_find_candidates(text)):
            if end > max_ends[bisect_right(starts, start)]:
                novelty = self.novelty(text, start, end)
                if novelty >= self._min_novelty:
                    findings.append(Finding("novel", start, end, novelty, start))
        return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the bytes per character that a span adds to its compressed context.

        Copies of the value are removed from the context so that a repeated secret is still found.
        """
        value = text[start:end]
        before = text[max(0, start - CONTEXT_CHARS) : start].replace(value, "")
        after = text[end : end + CONTEXT_CHARS].replace(value, "")
        baseline_size, full_size = (
            len(
                self._compressor.compress(
                    f"{_PREAMBLE}{before}{middle}{after}".encode()
                )
            )
            for middle in ("", value)
        )
        return (full_size - baseline_size) / len(value)


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    for pattern in (
        _AFTER_KEYWORD_PATTERN,
        _URL_PASSWORD_PATTERN,
        _PRIVATE_KEY_PATTERN,
    ):
        for context_match in pattern.finditer(text):
            for match in _CANDIDATE_PATTERN.finditer(text, *context_match.span(1)):
                lookback = max(0, match.start() - _MAX_KEYWORD_DISTANCE), match.start()
                is_near = (
                    pattern is not _AFTER_KEYWORD_PATTERN
                    or _KEYWORD_PATTERN.search(text, *lookback)
                )
                if is_near and len(
                    _CHAR_TRANSITION_PATTERN.findall(match[0])
                ) * _CHARS_PER_TRANSITION >= len(match[0]):
                    yield match.span()


def _scan_texts(
    identifiers: tuple[str, ...], min_novelty: float, texts: pa.Array
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield (row, text, findings) for texts with findings. A fast prefilter skips most texts."""
    scanner = SecretScanner(identifiers, min_novelty)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_REGEX)):
        text = texts[row].as_py()
        if findings := scanner.scan(text):
            yield row, text, findings


def _build_findings_array(
    identifiers: tuple[str, ...], min_novelty: float, texts: pa.Array
) -> pa.Array:
    by_row = {
        row: findings
        for row, _, findings in _scan_texts(identifiers, min_novelty, texts)
    }
    fields = zip(
        Finding._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
    )
    return pa.array(
        [by_row.get(row, []) for row in range(len(texts))], pa.list_(pa.struct(fields))
    )


def _redact_batch(
    identifiers: tuple[str, ...], min_novelty: float, texts: pa.Array
) -> pa.Array:
    """Return the redacted text for rows with findings, and null for all other rows."""
    redacted = [None] * len(texts)
    for row, text, findings in _scan_texts(identifiers, min_novelty, texts):
        segments, cursor = [], 0
        for finding in findings:
            if finding.start > cursor or not segments:
                segments.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        redacted[row] = PLACEHOLDER.join([*segments, text[cursor:]])
    return pa.array(redacted, pa.string())
