"""URL allowlist and blocklist filtering, using a trie over reversed host labels and path segments."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)
# Trie nodes are dicts keyed by host label or path segment. Neither can contain a slash, so these keys cannot collide.
_PATHS, _RULES = "/paths", "/rules"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`. An empty host or path is a wildcard."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a valid rule: {self}")


def _reverse_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def build_trie(rules: Sequence[Rule]) -> dict:
    """Build a trie that stores each rule under its complete path segments, keyed by its prefix of the next segment."""
    root: dict = {}
    for rule in rules:
        host = rule.host.translate(_LOWER_ASCII)
        *segments, prefix = rule.path.split("/")
        node = root
        for key in (
            *_reverse_host_labels(host),
            _PATHS,
            *segments,
            _RULES,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        entry = (
            len(host + rule.path),
            rule.verdict == BLOCK,
            len(host),
            host + rule.path,
            rule.verdict,
        )
        node[prefix] = max(entry, node.get(prefix, entry))
    return root


def _walk_trie(node: dict | None, keys: Sequence[str]) -> Iterator[dict]:
    """Yield the node and its descendants along `keys`, stopping at the first missing key."""
    for key in (*keys, None):
        if node is None:
            return
        yield node
        node = node.get(key)


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the text and verdict of the longest matching rule. Ties prefer block rules, then the longer host."""
    segments = path.split("/")
    matches = [
        rules_by_prefix[segment[:length]]
        for host_node in _walk_trie(trie, _reverse_host_labels(host))
        for path_node, segment in zip(
            _walk_trie(host_node.get(_PATHS), segments), segments
        )
        for length, rules_by_prefix in path_node.get(_RULES, {}).items()
        if segment[:length] in rules_by_prefix
    ]
    return max(matches)[-2:] if matches else None


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first `://`, and the path without its query or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    url_column: str = "url",
    default: str = ALLOW,
    max_rule_bytes: int = 1 << 23,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict`, which is `default` if no rule matches.

    The trie is broadcast, so rule sets larger than `max_rule_bytes` are rejected. No shuffle is needed.

    A URL that is null or lacks `://` gets an empty host and path. Ports and user names count as part of the host. All
    rows, including duplicates, and all columns are preserved. Existing columns with the output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}.")
    if sum(len((rule.host + rule.path).encode()) for rule in rules) > max_rule_bytes:
        raise ValueError(
            "The rules are too large to broadcast. Raise max_rule_bytes if the executors can hold them."
        )
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        matches = [
            find_longest_match(trie.value, *url) or (None, default) for url in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = extract_host_and_path(url_column)
    result = F.arrow_udf(classify_batch, "rule string, verdict string")(host, path)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": result["rule"],
            "verdict": result["verdict"],
        }
    )
