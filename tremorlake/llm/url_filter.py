"""URL filtering with allow and block glob rules, matched by a single bit-parallel automaton.

Each position in each glob is one bit of a state vector stored in 64-bit words. Each byte of the URL
advances all positions at once with a shift and two masks (Shift-And), so matching is linear in the
URL length and never backtracks. No shuffle is required.
"""

import posixpath
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from tremorlake.llm.arrays import flatten_string_bytes
from tremorlake.llm.rows import unwrap_row, wrap_row
from tremorlake.llm.tasks import apply_text_udf, sanitize_utf8

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(r"\*\*|\\?.", re.DOTALL)
_MAX_STATE_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs whose concatenated host and path fully match `glob`.

    `**` matches any characters, `*` any characters except a slash, and `?` one non-slash character.
    A backslash escapes the next character. `name` identifies the rule in the output.
    """

    glob: str
    verdict: str
    name: str | None = None


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix) tuples, longest first, also covering subdomains."""
    rules = []
    for verdict, host, path in sorted(sites, key=lambda site: -len(site[1] + site[2])):
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host + path)
        globs = [f"{escaped}**"] if path else [escaped, f"{escaped}/**"]
        rules += [
            UrlRule(prefix + glob, verdict, host + path)
            for glob in globs
            for prefix in ("", "*.")
        ]
    return rules


class GlobAutomaton:
    """Shift-And automaton for a list of globs. Its masks use 64 bytes per glob character."""

    def __init__(self, globs: Sequence[str]):
        all_bytes = np.arange(256)
        non_slash_bytes = all_bytes[all_bytes != ord("/")]
        continuation_bytes = np.arange(0x80, 0xC0)
        n_state_words = sum(len(glob.encode()) + 1 for glob in globs) // 64 + 1
        # Per-byte masks: `enters` holds transitions from the previous state, `keeps` holds self-loops.
        self.enters, self.keeps = np.zeros((2, 256, n_state_words), np.uint64)
        self.initial = np.zeros((1, n_state_words), np.uint64)
        self.finals = np.zeros(len(globs), np.uint64)
        state = -1

        def set_state_bit(masks: np.ndarray, rows) -> None:
            masks[rows, state // 64] |= np.uint64(1 << state % 64)

        for glob_index, glob in enumerate(globs):
            state += 1
            set_state_bit(self.initial, 0)
            for token in _GLOB_TOKEN.findall(glob):
                if token in ("*", "**"):
                    set_state_bit(
                        self.keeps, non_slash_bytes if token == "*" else all_bytes
                    )
                elif token == "?":
                    state += 1
                    set_state_bit(
                        self.enters, np.setdiff1d(non_slash_bytes, continuation_bytes)
                    )
                    set_state_bit(self.keeps, continuation_bytes)
                else:
                    for byte in token[-1].encode():
                        state += 1
                        set_state_bit(self.enters, byte)
            self.finals[glob_index] = state

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none matches."""
        batch_size = max(1, _MAX_STATE_WORDS_PER_BATCH // self.initial.size)
        results = [
            self._run(texts[start : start + batch_size])
            for start in range(0, len(texts), batch_size)
        ]
        return np.concatenate(results)

    def _run(self, texts: pa.Array) -> np.ndarray:
        content, bounds = flatten_string_bytes(texts)
        order = np.argsort(np.diff(bounds))
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        states = np.repeat(self.initial, len(texts), axis=0)
        for offset, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            state = states[n_finished:]
            byte = content[starts[n_finished:] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[n_finished:] = shifted & self.enters[byte] | state & self.keeps[byte]
        matched = np.ones((len(texts), len(self.finals) + 1), bool)
        matched[order, :-1] = (states[:, self.finals // 64] >> self.finals % 64) & 1
        return matched.argmax(axis=1)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`, without query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def undisguised(address: str) -> str:
    """Canonicalize a concatenated host and path.

    Strips the user info, port and trailing dot from the host and lowercases it, decodes percent
    escapes, and resolves empty and dot segments in the path.
    """
    authority, _, path = address.partition("/")
    host = (
        unquote(re.sub(r":\d*\Z", "", authority.rpartition("@")[2])).lower().rstrip(".")
    )
    path = unquote(path)
    is_directory = bool(address) and path.rpartition("/")[2] in ("", ".", "..")
    return (
        host
        + posixpath.normpath(f"/{path.lstrip('/')}").rstrip("/")
        + "/" * is_directory
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    undisguise: bool = False,
) -> DataFrame:
    """Match each row's `url` against `rules` and add `host`, `path`, `rule`, `verdict` and `glob`.

    The first matching rule applies. If none matches, `verdict` is `default` and `rule` and `glob`
    are null. Null URLs and URLs without `://` have an empty host and path; long URLs are not
    truncated. Rows are evaluated independently, including duplicates. Existing columns with the same
    names as the added ones are overwritten, and all others are preserved.

    If `undisguise` is set, addresses are canonicalized with `undisguised` before matching so that
    obfuscated URLs cannot bypass the rules. This does not affect the `host` and `path` columns.
    """
    automaton = GlobAutomaton([rule.glob for rule in rules])
    outcomes = [(rule.name, rule.verdict, rule.glob) for rule in rules] + [
        (None, default, None)
    ]

    def match_rules(addresses: pa.Array) -> list[pa.Array]:
        if undisguise:
            addresses = pa.array(map(undisguised, addresses.to_pylist()), pa.string())
        rule_indices = automaton.first_matches(addresses)
        return [
            pa.array(column, pa.string()).take(rule_indices)
            for column in zip(*outcomes)
        ]

    host, path = extract_host_and_path(sanitize_utf8("url"))
    outcome = apply_text_udf(
        match_rules, "rule string, verdict string, glob string", concat("host", "path")
    )
    with_outcome = wrap_row(pages, host=host, path=path).withColumn("outcome", outcome)
    return unwrap_row(
        with_outcome.select("*", "outcome.*"), "host", "path", "rule", "verdict", "glob"
    )
