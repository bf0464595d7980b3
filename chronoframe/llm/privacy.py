"""Find and mask personal data and credentials, in DataFrame expressions only.

Generous patterns propose spans that may overlap. E-mail addresses, IP addresses, payment
cards and phone numbers count as soon as they pass the check of their format. Other long
tokens may be credentials, and other numbers may be those of phones, persons or accounts; they
count if their name or format says so. For all that remain,
boosted trees over format and surroundings give a score, and a threshold chosen for precision on
examples kept apart selects those to report. The trees are fitted on the driver from a bounded
sample and then run as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.boosting import BoostedTrees
from chronoframe.llm.shared import stored

#: The last two are phone, identity and account numbers of any other format, and addresses such as name [at] host.
KINDS = ("email", "ip", "card", "phone", "secret", "number", "spelled_email")

# Each pattern begins where no earlier match could have begun, which keeps long runs of letters or digits linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Fixed beginnings of keys.
_BEGINNING = "(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-|AIza|eyJ|glpat-)"
_TOKEN = rf"(?<![A-Za-z0-9_/+=-])(?={_BEGINNING}|[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{{12,}}+"
_IBAN = "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]?[0-9])[A-Z0-9]{1,3})?"
# groups of digits, at most nine so that long tables of numbers stay linear, or seven digits and more in a row
_NUMBER = rf"(?<![A-Za-z0-9_/+=.,(-])(?:{_IBAN}|\(?[0-9]++(?:[ ().-]{{1,2}}+[0-9]++){{1,8}}|[0-9]{{7,}}+)(?![A-Za-z0-9_])"
_AT = r" ?[\[({<] ?(?:at|AT|At) ?[\])}>] ?"
_SPELLED = rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]+(?:(?:\.| ?[\[({{<] ?(?:dot|DOT|Dot) ?[\])}}>] ?)[A-Za-z0-9-]+)*"
_PATTERNS = dict(zip(KINDS, (_EMAIL, _IP, _CARD, _PHONE, _TOKEN, _NUMBER, _SPELLED), strict=True))
#: A text without these characters has no match.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Nor has one without a match of these, a digit where none is given.
_SIGNS = {"secret": f"[0-9]|{_BEGINNING}", "number": "[0-9][0-9 ().-]{5}", "spelled_email": _AT}

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: A name of a credential with an equals sign or colon: what follows is certain to be one.
_NAME = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|auth|credential)s?[\"' ]*[=:]"
_NAMED = rf"{_NAME}[\"' ]*$"
#: Names of numbers that belong to a person.
_OWNED = r"(?i)\b(?:(?:tele)?phone|tel|mobile|cell|fax|call|ssn|social security|passport|tax id|account|acct|iban|routing)(?: (?:number|no|nr|id))?[ .:#=]*(?:is )?$"
#: Formats of phone and identity numbers that hardly anything else has.
_FORMATS = (
    r"^(?:\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}"
    r"|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})$"
)
_DATE = r"^(?:(?:1[0-9]|20)[0-9]{2}([ .-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([ .-])[0-3]?[0-9]\2(?:1[0-9]|20)[0-9]{2})(?![0-9])"
#: The country before the rest of an international number, which counts as a phone already.
_COUNTRY = r"\+[0-9]{1,3}[ -]?$"
#: Share of right picks that the threshold must reach on examples kept apart.
PRECISION = 0.95
CONTEXT = 24


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the card checksum."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    figures = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(figures, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    if kind == "spelled_email":
        # round brackets also stand in sentences, so they need a host with a dot
        return match.rlike(r"(?i)[\[{<] ?at|\.[a-z]{2}|[\[({<] ?dot")
    return F.lit(True)


def iban(value: Column) -> Column:
    """Whether an account number passes the international checksum."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    figures = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    step = lambda rest, c: F.when(c.rlike("[A-Z]"), rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97
    return F.aggregate(figures, F.lit(0), step) == 1


def running(values: str, combine: str) -> Column:
    """Sum or maximum of a column's array up to each element.

    Blocks keep the work well below the square of the length."""
    start = {"sum": "0L", "max": "0L"}[combine]
    step = {"sum": "a + b", "max": "greatest(a, b)"}[combine]
    fold = lambda part: f"aggregate({part}, {start}, (a, b) -> {step})"
    joined = {"sum": "({} + {})", "max": "greatest({}, {})"}[combine]
    blocks = f"transform(sequence(0, int((size({values}) - 1) / 128)), i -> slice({values}, i * 128 + 1, 128))"
    sums = f"transform({blocks}, block -> {fold('block')})"
    within = f"transform(block, (x, j) -> {joined.format('before', fold('slice(block, 1, j + 1)'))})"
    blockwise = f"transform({blocks}, (block, i) -> transform(array({fold(f'slice(sums, 1, i)')}), before -> {within})[0])"
    return F.expr(f"if(size({values}) = 0, array(), flatten(transform(array({sums}), sums -> {blockwise})[0]))").cast("array<bigint>")


def candidates(texts: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """`texts` with an array for each kind: every match with its place and what stands around it.

    Splitting a text at the matches gives what lies between them; their lengths give the places, counted in
    characters."""
    for kind in kinds:
        text, pattern = F.col("text"), F.lit(_PATTERNS[kind])
        some = F.contains(text, F.lit(_NEEDED[kind])) if kind in _NEEDED else text.rlike(_SIGNS.get(kind, "[0-9]"))
        texts = texts.withColumn("matches", F.when(some, F.regexp_extract_all(text, pattern, 0)).otherwise(F.array().cast("array<string>")))
        texts = texts.withColumn("between", F.when(F.size("matches") > 0, F.split(text, _PATTERNS[kind], -1)).otherwise(F.array().cast("array<string>")))
        texts = texts.withColumn("lengths", F.expr("transform(matches, (m, i) -> bigint(length(m) + length(between[i])))"))
        texts = texts.withColumn("ends", running("lengths", "sum"))
        found = F.expr(
            "transform(matches, (m, i) -> struct(ends[i] - length(m) as start, ends[i] as end, m as value,"
            f" right(between[i], {CONTEXT}) as before, left(between[i + 1], {CONTEXT}) as after))"
        )
        texts = texts.withColumn(kind, found).drop("matches", "between", "lengths", "ends")
    return texts


def features(x: Column) -> list[Column]:
    """Format and surroundings of a token, as numbers."""
    value, size = x["value"], F.length(x["value"]).cast("double")
    share = lambda characters: F.length(F.regexp_replace(value, f"[^{characters}]", "")) / size
    return [
        size, share("0-9"), share("A-Z"), share("a-z"), share("a-fA-F0-9"), share("_/+=-"), share("aeiouAEIOU"),
        F.size(F.array_distinct(F.split(value, ""))) / size,
        F.length(F.regexp_replace(value, "[A-Za-z]+|[0-9]+", "x")) / size,
        x["before"].rlike("[=:\"'][\"' ]?$").cast("double"), x["after"].rlike("^[\"';,]").cast("double"),
        x["before"].rlike("[A-Za-z] $").cast("double"), value.contains("=").cast("double"),
    ]


def shape(x: Column) -> list[Column]:
    """Further features of a number: its digits, their groups, and the first and last of these."""
    groups = F.regexp_extract_all(x["value"], F.lit("[0-9]+"), 0)
    return [F.length(digits(x["value"])), F.size(groups), F.length(F.get(groups, F.lit(0))), F.length(F.element_at(groups, -1))]


def possible(kind: str, x: Column) -> Column:
    """Whether a match may be of its kind at all."""
    if kind == "secret":
        return F.lit(True)
    return F.when(x["value"].rlike("^[A-Z]"), iban(x["value"])).otherwise(F.length(digits(x["value"])).between(7, 20) & ~x["value"].rlike(_DATE))


def certain(kind: str, x: Column) -> Column:
    """Whether a token is a credential by its name or beginning, or a number a personal one by its name or format."""
    if kind == "number":
        return x["value"].rlike("^[A-Z]") | x["before"].rlike(_OWNED) | x["value"].rlike(_FORMATS)
    return F.concat(x["before"], F.regexp_extract(x["value"], "^[A-Za-z_]*=", 0)).rlike(_NAMED) | x["value"].rlike(f"^{_BEGINNING}")


@dataclass
class TokenModel:
    """Picks secrets or numbers: all certain ones, and those whose score reaches `threshold`."""

    kind: str
    trees: BoostedTrees
    threshold: float

    def picks(self, x: Column) -> Column:
        picked = certain(self.kind, x)
        if self.threshold < float("inf"):
            # the features are computed once for all trees
            numbers = F.array(*(f.cast("double") for f in described(self.kind, x)))
            score = lambda f: self.trees.column([f[i] for i in range(len(described(self.kind, x)))])
            picked = picked | (F.transform(F.array(numbers), score)[0] >= self.threshold)
        return possible(self.kind, x) & picked & (~x["before"].rlike(_COUNTRY) if self.kind == "number" else F.lit(True))


def described(kind: str, x: Column) -> list[Column]:
    return features(x) + (shape(x) if kind == "number" else [])


def token_models(docs: DataFrame, sample: int, seed: int = 13) -> dict[str, TokenModel]:
    """Fit trees for secrets and for numbers, each on at most `sample` certain examples out of all
    documents, and on the other tokens or numbers of at most `sample` documents.

    Examples need no labels by hand: a token assigned to something called a password, key or
    the like, or with the fixed beginning of a known kind of key, is a secret; a number called a phone or
    account, of a telling format or after a country code is a personal one. The trees don't see the names,
    only format and punctuation, and so learn to find others without them. Certain examples are
    rare, so they are drawn from everywhere; for the threshold both sides count by their true numbers."""
    texts = docs.select("doc_id", "text")
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample).distinct()
    # stored, since Spark would else look for tokens in all documents before it draws the sample
    others = stored(texts.join(F.broadcast(drawn), "doc_id"))
    share = max(1.0, docs.count() / sample)
    return {kind: token_model(kind, examples(kind, texts, True), examples(kind, others, False), sample, share) for kind in ("secret", "number")}


def token_model(kind: str, sure: DataFrame, others: DataFrame, sample: int, share: float) -> TokenModel:
    """Trees that tell certain examples from others, each of which stands for `share` in the whole table."""
    sure = stored(sure)
    found = [sure.orderBy("h").limit(sample).collect(), others.orderBy("h").limit(20 * sample).collect()]
    if not all(found):
        return TokenModel(kind, BoostedTrees(np.zeros((0, 1)), np.zeros(0)), float("inf"))
    weights = sure.count() / len(found[0]), share
    rows = sorted((r.h, 1 - side, weights[side], r.f) for side in (0, 1) for r in found[side])
    f, y, weight = np.array([r[3] for r in rows]), np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])
    apart = np.arange(len(y)) % 4 == 0
    trees = BoostedTrees(f[~apart], y[~apart], trees=15)
    margin, target, weight = trees.margin(f[apart]), y[apart], weight[apart]
    order = np.argsort(-margin, kind="stable")
    right = np.cumsum((weight * target)[order]) / np.cumsum(weight[order])
    last = np.append(margin[order][1:] != margin[order][:-1], True)[: len(order)]
    good = np.flatnonzero((right >= PRECISION) & last)
    return TokenModel(kind, trees, float(margin[order][good[-1]]) - 1e-9 if len(good) else float("inf"))


def examples(kind: str, texts: DataFrame, sure: bool) -> DataFrame:
    """Features of the certain or the other matches in some texts, and a hash to draw them by."""
    x = F.col("x")
    # the outer form, since Spark would else search each text again to see whether it has any match
    found = candidates(texts.select("text"), (kind,)).select(F.explode_outer(kind).alias("x")).where(x.isNotNull() & possible(kind, x))
    known = certain(kind, x) | x["before"].rlike(_COUNTRY) if kind == "number" else certain(kind, x)
    found = found.where(known if sure else ~known).withColumn("x", x.withField("before", F.regexp_replace(x["before"], _COUNTRY, "")))
    return found.select(F.array(*(f.cast("double") for f in described(kind, x))).alias("f"), F.xxhash64("x.value").alias("h"))


def spans(texts: DataFrame, models: dict[str, TokenModel]) -> DataFrame:
    """`texts` with `spans`, an array of (start, kind, end) in order; kinds as in KINDS, ends exclusive."""
    texts = candidates(texts)
    kept = []
    for rank, kind in enumerate(KINDS):
        good = models[kind].picks if kind in models else (lambda x, kind=kind: valid(kind, x["value"]))
        kept.append(picked(F.col(kind), good, rank))
    return texts.withColumn("spans", F.array_sort(F.concat(*kept))).drop(*KINDS)


def picked(found: Column, good, rank: int) -> Column:
    return F.transform(F.filter(found, lambda x: good(x)), lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("kind"), x["end"].alias("end")))


def personal_data(docs: DataFrame, sample: int = 10_000) -> DataFrame:
    """`doc_id` and `spans` of personal data and credentials in each document.

    Takes `doc_id` and `text`; other columns are ignored. A span has `start` and `end` in
    characters, the end exclusive, and `kind`, a place in KINDS; spans are sorted and may overlap. A
    null text counts as empty. `sample` bounds what the models for credentials and numbers are fitted on;
    those that their name or format gives away are reported whatever the models learn.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return spans(texts, token_models(docs, sample)).select("doc_id", "spans")


def mask_personal_data(docs: DataFrame, sample: int = 10_000) -> DataFrame:
    """The documents with each span replaced by the name of its kind, such as <email>.

    Overlapping spans become one, named after the first. All other columns and texts without
    spans stay as they are."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    found = spans(docs.select(whole, "text"), token_models(docs, sample))
    # cut into short pieces first: reaching the middle of a long string means reading it from the start
    found = found.withColumn("pieces", F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit("(?s).{1,1000}"), 0)))
    found = found.withColumn("ends", F.expr("transform(spans, x -> x.end)")).withColumn("reach", running("ends", "max"))
    names = ", ".join(f"'<{k}>'" for k in KINDS)
    cut = (
        "if({b} <= {a}, '', substring(array_join(slice(pieces, int({a} div 1000) + 1, int(({b} - 1) div 1000) - int({a} div 1000) + 1), ''),"
        " int({a} % 1000) + 1, int({b} - {a})))"
    )
    before = "if(i = 0, 0L, reach[i - 1])"
    parts = f"transform(spans, (x, i) -> if(x.start < {before}, '', concat({cut.format(a=before, b='x.start')}, array({names})[x.kind])))"
    tail = cut.format(a="element_at(reach, -1)", b="length(text)")
    masked = F.expr(f"concat(array_join({parts}, ''), {tail})")
    found = found.withColumn("masked", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    return found.select(*(F.col("masked").alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
