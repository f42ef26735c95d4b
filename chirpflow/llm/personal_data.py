"""Find and mask personal data with rules, labelers and a trained classifier.

Fixed patterns give the base spans, which always count. Further candidates
(secrets, phone numbers without a country code, names of people, street
addresses) are less certain. Three labelers vote on every span: one on its
form, one on a gazetteer for its kind (domains, country codes, card issuers,
surnames, towns), one on the words before it. Expectation-maximisation estimates
from their agreement how reliable each is, and the resulting odds train a
naive Bayes classifier over span features, which decides on the candidates.

Everything that touches a text is a built-in Spark expression. Only counts
by vote and feature pattern, two thousand rows at most, reach the driver.

Positions are code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, a cheap test for texts worth searching,
    the check a match must pass, and what the labelers look for."""

    name: str
    pattern: str
    hint: str
    valid: str
    form: str
    known: str
    context: str
    base: bool = True


#: Endings of mail domains: any country's two letters, or one of these.
DOMAIN_ENDINGS = "[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|app|dev|eu|museum|coop|aero"
#: Country calling codes by their first digits.
CALLING_CODES = ("1|7|2[07]|21[1-368]|2[2-6][0-9]|29[01789]|3[0-469]|35[0-9]|37[0-8]|38[0-35-79]|4[013-9]|42[013]|5[1-8]|50[0-9]|59[0-9]|"
                 "6[0-6]|67[02-9]|68[0-35-9]|69[0-2]|8[1246]|85[02356]|88[06]|9[0-58]|96[0-8]|97[0-79]|99[2-68]")
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice|Amy|Andrew|Anna|Anthony|Barbara|Brian|Carol|Charles|Christopher|Daniel|David|Deborah|Donald|Donna|Dorothy|Edward|Elizabeth|"
    "Emily|Emma|George|Helen|James|Jennifer|Jessica|John|Joseph|Joshua|Karen|Kenneth|Kevin|Laura|Linda|Lisa|Margaret|Mark|Mary|Matthew|"
    "Michael|Michelle|Nancy|Patricia|Paul|Rebecca|Richard|Robert|Ronald|Sandra|Sarah|Sharon|Steven|Susan|Thomas|Timothy|William|"
    "Andreas|Angelika|Birgit|Christian|Frank|Gabriele|Hans|Heike|Jürgen|Karin|Klaus|Markus|Monika|Petra|Sabine|Stefan|Stefanie|Ursula|"
    "Wolfgang|Antoine|Camille|Catherine|Chantal|François|Françoise|Guillaume|Isabelle|Jacques|Jean|Laurent|Luc|Marie|Monique|Nathalie|"
    "Nicolas|Philippe|Pierre|Sophie|Sylvie|Thierry|Alejandro|Antonio|Carlos|Carmen|Diego|Francisco|Isabel|Javier|José|Josefa|Juan|Luis|"
    "Manuel|María|Miguel|Pablo|Pedro|Pilar|Rosa|Teresa")
#: Common surnames in the same languages.
SURNAMES = (
    "Adams|Allen|Anderson|Baker|Brown|Campbell|Carter|Clark|Davis|Evans|Green|Hall|Harris|Hill|Jackson|Johnson|Jones|King|Lee|Lewis|"
    "Miller|Mitchell|Moore|Nelson|Roberts|Robinson|Scott|Smith|Taylor|Thompson|Turner|Walker|White|Williams|Wilson|Wright|Young|"
    "Bauer|Becker|Fischer|Hoffmann|Klein|Koch|Meyer|Müller|Neumann|Richter|Schmidt|Schneider|Schröder|Schulz|Schwarz|Wagner|Weber|Wolf|"
    "Bernard|Dubois|Durand|Fournier|Girard|Lambert|Laurent|Lefebvre|Leroy|Martin|Moreau|Morel|Petit|Robert|Roux|Simon|"
    "Álvarez|Díaz|Fernández|García|Gómez|González|Hernández|Jiménez|López|Martínez|Moreno|Muñoz|Pérez|Rodríguez|Romero|Ruiz|Sánchez|Torres")
#: Large towns in the countries of these languages.
TOWNS = (
    "London|Birmingham|Manchester|Leeds|Glasgow|Edinburgh|Dublin|New York|Los Angeles|Chicago|Houston|Phoenix|Boston|Seattle|Toronto|"
    "Sydney|Melbourne|Berlin|Hamburg|München|Köln|Frankfurt|Stuttgart|Düsseldorf|Leipzig|Dresden|Wien|Graz|Zürich|Basel|Paris|Marseille|"
    "Lyon|Toulouse|Nice|Nantes|Bordeaux|Lille|Genève|Bruxelles|Madrid|Barcelona|Valencia|Sevilla|Zaragoza|Málaga|Bilbao|Bogotá|Lima|"
    "Santiago|Buenos Aires")


# Patterns start where no character of the same run precedes, or where the
# last match ended, and their repetitions give nothing back; that keeps the
# search linear in texts with very long runs and finds the same matches.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++", "@",
         "true", r"^[^@]{1,64}@.{3,255}$", rf"(?i)\.({DOMAIN_ENDINGS})$", r"mail|contact|write|address"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"forall(split(m, '[.]'), x -> length(ltrim('0', x)) <= 3 and coalesce(try_cast(ltrim('0', x) as int), 0) <= 255)",
         r"^[1-9][0-9.]{6,}$", r"^(?!0\.|127\.|22[4-9]\.|2[3-5][0-9]\.)", r"ip|host|server|from|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]",
         "length(translate(m, ' -', '')) between 16 and 19 and luhn_check(translate(m, ' -', ''))",
         r"^([0-9]{16}|[0-9]{4}([ -][0-9]{4}){3})$", r"^(4|5[1-5]|2[2-7]|3[47]|6)", r"card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         "length(regexp_replace(m, '[^0-9]', '')) between 8 and 15",
         r"^\+[0-9]{1,3}[ .-]?\(?[0-9]+\)?[0-9 .-]+$", rf"^\+({CALLING_CODES})",
         r"phone|call|tel|mobile|fax"),
    Kind("secret", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{24,}+", r"[0-9]",
         "m rlike '[A-Za-z]'", r"^([0-9a-fA-F]{32,}|[A-Za-z0-9_]{36,})$",
         r"^(sk_|pk_|gh[opsu]_|github_pat_|glpat|AKIA|ASIA|AIza|xox|eyJ|npm_|([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$)",
         r"(token|key|secret|password)\W*$", base=False),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])", r"[0-9]{3}[ .-][0-9]{4}",
         "true", r"^\([0-9]{3}\) [0-9]{3}-[0-9]{4}$", r"^\(?[2-9]", r"phone|call|tel|mobile|fax", base=False),
    Kind("person", rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra?)\.? |(?:{GIVEN_NAMES}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
         rf"(?=[\p{{Lu}}])(?<!\p{{L}})(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra?|{GIVEN_NAMES})[. ]", "true",
         r"^\p{Lu}\p{Ll}+\.? \p{Lu}\p{Ll}{2,}( \p{Lu}\p{Ll}{2,})?$", rf" ({SURNAMES})$",
         r"(name|dear|by|from|author|contact|signed|von|par|por)\W*$", base=False),
    Kind("address", r"(?<![\p{L}0-9])(?:[0-9]{1,5} (?:\p{Lu}\p{Ll}++ ){1,3}?(?:Street|Road|Avenue|Lane|Drive|Boulevard|Square)"
         r"|\p{Lu}\p{Ll}*(?:straße|strasse|gasse|allee|platz) [0-9]{1,4}|(?:[Cc]alle|[Pp]laza) (?:\p{L}++ ){1,4}?[0-9]{1,4})(?![\p{L}0-9])"
         r"(?:,? [0-9]{5})?+(?:,? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?)?+",
         r" [0-9]|[0-9] \p{Lu}", "true",
         r"[0-9]{5}|^[0-9]+ ", rf"({TOWNS})$", r"(address|live[sd]? (at|in)|at|home|wohnhaft|adresse|dirección|domicilio)\W*$", base=False),
)
BASE_KINDS = tuple(k.name for k in KINDS if k.base)
_ORDER = {k.name: i for i, k in enumerate(KINDS)}
CONTEXT_CHARS = 24


def _with_matches(docs: DataFrame) -> DataFrame:
    """Add, per kind, its matches and the text between them."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({f"_m_{k.name}": F.when(text.rlike(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
                              for k in KINDS})
    return found.withColumns({f"_g_{k.name}": F.when(F.size(f"_m_{k.name}") > 0, F.split(text, k.pattern, -1))
                              for k in KINDS})


def _spans_of(kind: Kind) -> str:
    """SQL for the valid spans of one kind: positions are running lengths of
    the texts between matches and of the matches."""
    m, g = f"_m_{kind.name}", f"_g_{kind.name}"
    return f"""
      filter(aggregate(
        zip_with({m}, slice({g}, 1, size({m})), (m, g) -> struct(m, g)),
        struct(0 as at, cast(array() as array<struct<kind: int, start: int, stop: int, m: string, before: string>>) as spans),
        (acc, x) -> struct(
          acc.at + length(x.g) + length(x.m) as at,
          concat(acc.spans, array(struct({_ORDER[kind.name]} as kind, acc.at + length(x.g) as start,
            acc.at + length(x.g) + length(x.m) as stop, x.m as m, lower(right(x.g, {CONTEXT_CHARS})) as before))) as spans),
        acc -> acc.spans), s -> exists(array(s.m), m -> {kind.valid}))"""


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: all base spans, and candidates that overlap
    none of them, ordered by kind and start."""
    found = _with_matches(docs)
    none = "cast(array() as array<struct<kind: int, start: int, stop: int, m: string, before: string>>)"
    # `filter` on a null list is null, so texts without a match cost nothing here
    parts = {k.name: f"coalesce({_spans_of(k)}, {none})" for k in KINDS}
    base = F.expr(f"concat({', '.join(parts[k] for k in BASE_KINDS)})")
    more = F.expr(f"concat({', '.join(parts[k.name] for k in KINDS if not k.base)})")
    return (found.withColumns({"_base": base, "_more": more})
            .withColumn("spans", F.expr("concat(_base, filter(_more, "
                                        "c -> not exists(_base, b -> b.start < c.stop and c.start < b.stop)))"))
            .select(*docs.columns, "spans"))


def _case(per_kind: dict[str, str]) -> str:
    return f"case s.kind {' '.join(f'when {_ORDER[k]} then {sql}' for k, sql in per_kind.items())} end"


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


#: The labelers' votes and the classifier's features of a span ``s``, in SQL.
VOTES = {
    "form": _case({k.name: f"s.m rlike {_quoted(k.form)}" for k in KINDS}),
    "known": _case({k.name: f"s.m rlike {_quoted(k.known)}" for k in KINDS}),
    "context": _case({k.name: f"s.before rlike {_quoted(k.context)}" for k in KINDS}),
}
FEATURES = {
    "kind": "s.kind",
    "length": "least(length(s.m) div 8, 5)",
    "digits": "4 * length(regexp_replace(s.m, '[^0-9]', '')) div length(s.m)",
    "form": f"int({VOTES['form']})",
    "known": f"int({VOTES['known']})",
    "context": f"int({VOTES['context']})",
}


def estimate_reliability(votes: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """Chance that a span is personal data for each vote pattern.

    ``votes`` counts patterns of true and false votes. Each labeler has a
    rate of true votes on real spans and one on others; rates and chances
    are re-estimated in turn, starting from the share of true votes.
    """
    chance = {v: (1 + sum(v)) / (2 + len(v)) for v in votes}
    for _ in range(rounds):
        real = sum(n * chance[v] for v, n in votes.items())
        other = sum(n * (1 - chance[v]) for v, n in votes.items())
        prior = (real + 1) / (real + other + 2)
        width = len(next(iter(votes), ()))
        on_real = [(sum(n * chance[v] for v, n in votes.items() if v[i]) + 2) / (real + 3) for i in range(width)]
        on_other = [(sum(n * (1 - chance[v]) for v, n in votes.items() if v[i]) + 1) / (other + 3) for i in range(width)]
        for v in votes:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(a / b) if x else math.log((1 - a) / (1 - b)) for x, a, b in zip(v, on_real, on_other))
            chance[v] = 1 / (1 + math.exp(-odds))
    return chance


def train_span_classifier(spans: DataFrame) -> str:
    """SQL for the log odds that a span ``s`` is personal data, learned from
    all ``spans`` (an array column of that name)."""
    names = [*VOTES, *(f"f_{f}" for f in FEATURES)]
    counted = (spans.select(F.explode("spans").alias("s"))
               .select(*[F.expr(sql).cast("int").alias(n) for n, sql in zip(names, [*VOTES.values(), *FEATURES.values()])])
               .groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect())  # as many rows as patterns: 8 kinds x 6 x 5 x 8 at most
    votes: dict[tuple, float] = defaultdict(float)
    for row in counted:
        votes[tuple(row[v] for v in VOTES)] += row["n"]
    chance = estimate_reliability(votes)
    real, other = 1.0, 1.0
    seen: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
    for row in counted:
        p = chance[tuple(row[v] for v in VOTES)]
        real, other = real + row["n"] * p, other + row["n"] * (1 - p)
        for feature in FEATURES:
            weight = seen[feature, row[f"f_{feature}"]]
            weight[0] += row["n"] * p
            weight[1] += row["n"] * (1 - p)
    terms = [f"{math.log(real / other):.6f}D"]
    for feature, sql in FEATURES.items():
        cases = " ".join(f"when {value} then {math.log(a / real / (b / other)):.6f}D"
                         for (f, value), (a, b) in sorted(seen.items()) if f == feature)
        terms += [f"case {sql} {cases} else 0D end"] if cases else []
    return " + ".join(terms)


def accepted_spans(log_odds: str) -> Column:
    """Base spans, and the candidates that the classifier takes for real."""
    return F.expr(f"filter(spans, s -> s.kind < {len(BASE_KINDS)} or {log_odds} > 0)")


def find_personal_data(docs: DataFrame, folder: str) -> DataFrame:
    """One row per document: doc_id, base spans by kind, a hash over the
    base spans, and all spans as ``kind:start:end``.

    ``folder`` is a new one on shared storage; spans are written there once
    and then read for training and for the result.
    """
    candidate_spans(docs.select("doc_id", "text")).select("doc_id", "spans").write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder)
    names = F.array(*[F.lit(k.name) for k in KINDS])
    found = spans.select("doc_id", accepted_spans(train_span_classifier(spans)).alias("spans"))

    def listed(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = {_ORDER[name]})))").alias(f"n_{name}")
              for name in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets.

    Where spans overlap, the one that starts first (then the longest) names
    the mask, which covers all of them. Texts without spans stay as they are.
    """
    found = candidate_spans(docs.select(F.struct("*").alias("_row"), "text"))
    log_odds = train_span_classifier(candidate_spans(docs.select("text")))
    merged = """
      aggregate(array_sort(transform(_spans, s -> struct(s.start, -s.stop as back, s.kind))),
        cast(array() as array<struct<start: int, stop: int, kind: int>>),
        (acc, s) -> case when size(acc) > 0 and s.start < element_at(acc, -1).stop
          then concat(slice(acc, 1, size(acc) - 1), array(struct(element_at(acc, -1).start as start,
            greatest(element_at(acc, -1).stop, -s.back) as stop, element_at(acc, -1).kind as kind)))
          else concat(acc, array(struct(s.start as start, -s.back as stop, s.kind as kind))) end)"""
    names = ", ".join(f"'[{k.name.upper()}]'" for k in KINDS)
    masked = f"""
      concat(array_join(transform(_merged, (s, i) -> concat(
          substring(text, if(i = 0, 0, get(_merged, i - 1).stop) + 1, s.start - if(i = 0, 0, get(_merged, i - 1).stop)),
          get(array({names}), s.kind))), ''),
        substring(text, element_at(_merged, -1).stop + 1))"""
    return (found.withColumn("_spans", accepted_spans(log_odds)).withColumn("_merged", F.expr(merged))
            .withColumn("_masked", F.when(F.size("_merged") > 0, F.expr(masked)).otherwise(F.col("text")))
            .select(*[F.col("_masked").alias(c) if c == "text" else F.col("_row").getField(c).alias(c)
                      for c in docs.columns]))
