"""URL filtering by listed host and path rules, and by token rules mined from the URLs they judge."""

from __future__ import annotations

import string
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_columns

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    A rule such as ``example.com/en/`` fits the host, its subdomains, and paths that start with its
    own. For short lists: each rule is one condition.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens: labels of the host, path segments without digits, query keys."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "\\?([^#]*)", 1)
    words = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))
    segments = F.filter(F.split(path, "/"), lambda x: ~x.rlike("[0-9]"))
    keys = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    every = F.concat(words("host:", F.reverse(F.split(host, "\\."))), words("path:", segments), words("query:", keys))
    return F.array_distinct(every)


def telling_tokens(judged: DataFrame, least: float) -> list[tuple[str, int, int]]:
    """Tokens of at least ``least`` blocked URLs, with their blocked URLs and their others."""
    each = judged.select((F.col("verdict") == BLOCK).alias("blocked"), F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count_if("blocked").alias("blocked"), F.count("*").alias("urls"))
    found = counts.where((F.col("blocked") > 0) & (F.col("blocked") >= least)).collect()
    return sorted((r.token, r.blocked, r.urls - r.blocked) for r in found)


def _longer_sets(judged: DataFrame, kept: set[tuple[str, ...]], least: float) -> dict[tuple[str, ...], tuple[int, int]]:
    """Sets one token longer than those ``kept``, all of whose parts are kept, in at least ``least`` blocked URLs.

    Each comes with its blocked URLs and its others. Every URL counts the sets that stand in it."""
    size = len(next(iter(kept)))
    after = defaultdict(set)
    for tokens in kept:
        for k, token in enumerate(tokens):
            after[tokens[:k]].add(token)
    known = set().union(*kept)

    def count(verdicts, tokens):
        blocked, others = Counter(), Counter()
        for verdict, own in zip(verdicts.to_pylist(), tokens.to_pylist()):
            own, inside = sorted(known.intersection(own)), [()]
            for _ in range(size):
                inside = [s + (t,) for s in inside if s in after for t in own if t in after[s]]
            longer = (s + (t,) for s in inside for t in own if t > s[-1] and s[1:] + (t,) in kept)
            (blocked if verdict == BLOCK else others).update(
                s for s in longer if all(s[:k] + s[k + 1 :] in kept for k in range(1, size))
            )
        found = list(blocked | others)
        return {"set": [list(s) for s in found], "blocked": [blocked[s] for s in found], "others": [others[s] for s in found]}

    counted = map_columns(judged, ["verdict", "tokens"], count, "set array<string>, blocked long, others long")
    sums = counted.groupBy("set").agg(F.sum("blocked").alias("blocked"), F.sum("others").alias("others"))
    return {tuple(r.set): (r.blocked, r.others) for r in sums.where((F.col("blocked") > 0) & (F.col("blocked") >= least)).collect()}


def mine_rules(
    judged: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9
) -> list[tuple[frozenset[str], float]]:
    """Token combinations that mark blocked URLs, with their confidence.

    ``judged`` holds the ``tokens`` of every URL and its ``verdict``, null where nothing is known. A rule's
    tokens stand together in blocked URLs that make up at least the share ``min_support`` of the URLs with a
    verdict. URLs without one count against a rule, so that what is only known to be blocked in part, such as a
    domain with two blocked languages, is not blocked as a whole. Rules with a shorter rule inside are left out.

    All tokens of every URL count, and rules may have any length. Sets of tokens grow by one token per pass over
    the URLs. A set grows no further once it is a rule, or if one of its tokens keeps out none of the URLs that
    are not blocked: without that token it marks at least as well. So tokens that always come together, such as
    the segments of a long path, do not multiply, and no rule is missed.
    """
    known = judged.agg(F.count("verdict")).first()[0]
    if not known:
        return []
    least = min_support * known
    found = {(token,): (blocked, others) for token, blocked, others in telling_tokens(judged, least)}
    shorter: dict[tuple[str, ...], int] = {}
    rules: list[tuple[frozenset[str], float]] = []
    while found:
        kept = {}
        for tokens, (blocked, others) in sorted(found.items()):
            parts = (tokens[:k] + tokens[k + 1 :] for k in range(len(tokens)))
            if any(shorter.get(part) == others for part in parts):
                continue
            confidence = blocked / (blocked + others)
            if confidence >= min_confidence:
                rules.append((frozenset(tokens), confidence))
            else:
                kept[tokens] = others
        shorter, found = kept, _longer_sets(judged, set(kept), least) if len(kept) > 1 else {}
    return rules


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: ``(id_col, host, path, rule, verdict, confidence)``, one row per input row.

    The longest listed rule that fits decides. The URLs it decides are the labels from which token
    rules are mined; a URL without a listed rule is blocked if a mined rule's tokens are all in it, found
    through an index by token, and allowed otherwise. ``confidence`` is that of the mined rule. A null
    URL has no host, path or tokens and is allowed.
    """
    named = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"))
    host, path = host_and_path(F.col("url"))
    named = named.withColumns({"host": host, "path": path})
    named = named.withColumns(
        {
            "rule": listed_rule(F.col("host"), F.col("path"), rules),
            "tokens": url_tokens(F.col("url"), F.col("host"), F.col("path")),
        }
    )
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    index = defaultdict(list)
    for tokens, confidence in mine_rules(named.select("tokens", verdict.alias("verdict"))):
        index[min(tokens)].append((tokens, confidence))

    def match(ids, verdicts, tokens):
        out = []
        for v, own in zip(verdicts.to_pylist(), tokens.to_pylist()):
            own = set(own) if v is None else set()
            out.append(max((c for t in own for rule, c in index.get(t, ()) if rule <= own), default=None))
        final = [v or (BLOCK if c is not None else ALLOW) for v, c in zip(verdicts.to_pylist(), out)]
        return {id_col: ids, "verdict": final, "confidence": out}

    judged = map_columns(
        named.withColumn("listed", verdict),
        ["id", "listed", "tokens"],
        match,
        f"`{id_col}` long, verdict string, confidence double",
        keep=("host", "path", "rule"),
    )
    return judged.select(id_col, "host", "path", "rule", "verdict", "confidence")
