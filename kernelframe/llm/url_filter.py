"""URL filtering: site rules first, then a weighted vocabulary of unwanted terms."""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import lower_ascii
from kernelframe.sources.tables import read_table

# One strict term rejects a page; soft terms are common in harmless
# addresses too, so they reject only together.
STRICT_TERMS = ["porn", "porno", "pornhub", "xxx", "xvideos", "hentai", "camgirl", "camgirls", "escorts", "milf",
                "bdsm", "nsfw", "warez", "keygen", "phishing", "malware"]
SOFT_TERMS = {
    "sex": 1.0, "sexy": 1.0, "adult": 0.5, "nude": 1.0, "naked": 0.5, "erotic": 1.0, "dating": 0.5, "webcam": 0.5,
    "casino": 1.0, "poker": 0.5, "betting": 1.0, "gambling": 1.0, "slots": 0.5, "jackpot": 0.5, "viagra": 1.0,
    "pills": 0.5, "loan": 0.5, "payday": 0.5, "crack": 0.5, "torrent": 0.5, "proxy": 0.5, "hack": 0.5, "cheats": 0.5,
}
# Site rules: decision, host (its subdomains included) and start of the path.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _matcher(strict, soft):
    terms = ahocorasick.Automaton()
    for term, weight in [*soft.items(), *((term, None) for term in strict)]:
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    return terms


def count_terms(terms: ahocorasick.Automaton, address: str) -> tuple[int, int, float]:
    """Strict hits, distinct soft terms and their summed weight in one address.

    A term counts only if no letter or digit touches it on either side.
    """
    strict, soft = 0, {}
    for end, (term, weight) in terms.iter(address):
        start = end - len(term)
        if (start >= 0 and address[start].isalnum()) or address[end + 1:end + 2].isalnum():
            continue
        if weight is None:
            strict += 1
        else:
            soft[term] = weight
    return strict, len(soft), sum(soft.values())


def _site_rule(rules: dict, host: str, path: str):
    """The longest rule for the host or a domain above it whose path starts the given one."""
    best, domain = None, host
    while domain:
        for start, decision in rules.get(domain, ()):
            if path.startswith(start) and (best is None or len(domain + start) > len(best[0])):
                best = (domain + start, decision)
        domain = domain.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, site_rules=SITE_RULES, strict=STRICT_TERMS, soft=SOFT_TERMS,
               min_soft: int = 2, min_weight: float = 1.5, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and term counts to each page.

    The longest fitting site rule decides.  Without one, a page is blocked if
    its address holds one strict term, or at least ``min_soft`` different
    soft terms that weigh ``min_weight`` together.  Rules and terms are
    parameters of bounded size and travel with the task.

    A null address or one without "://" has an empty host and path, and its
    whole text is still searched for terms; null is allowed.
    """
    by_host: dict[str, list] = {}
    for decision, host, path in site_rules:
        by_host.setdefault(host, []).append((path, decision))
    strict, soft = list(strict), dict(soft)

    @F.pandas_udf("rule string, verdict string, n_strict int, n_soft int, soft_weight double")
    def judge(parts: pd.DataFrame) -> pd.DataFrame:
        terms, out = _matcher(strict, soft), []
        for host, path, address in zip(parts["host"], parts["path"], parts["address"]):
            n_strict, n_soft, weight = count_terms(terms, address)
            rule = _site_rule(by_host, host, path)
            bad = n_strict > 0 or (n_soft >= min_soft and weight >= min_weight)
            out.append((rule and rule[0], rule[1] if rule else "block" if bad else "allow", n_strict, n_soft, weight))
        return pd.DataFrame(out, columns=["rule", "verdict", "n_strict", "n_soft", "soft_weight"])

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url_col, F.lit(""))
    host, path = lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict", "n_strict", "n_soft", "soft_weight"}]
    split = pages.select(*kept, host.alias("host"), path.alias("path"), lower_ascii(url).alias("_address"))
    return split.withColumn("_judged", judge(F.struct("host", "path", F.col("_address").alias("address")))).select(
        *kept, "host", "path", "_judged.*")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
