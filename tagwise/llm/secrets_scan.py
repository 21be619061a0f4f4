"""Secrets in source code, configuration and prose, by patterns and by assignment.

Fixed patterns find well-known forms anywhere in a text.  Beyond them, texts
are read as assignments, also with a declared type or a value on the next line: names and literals are paired, names that are set to
another name take over its literal, and a literal is reported if the name it
ends up under is a sensitive one and the literal looks like a real value.
What is assigned to a sensitive name, or passed to a call of one, is read token by
token, so that joined strings, fallbacks and arguments are found as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "literal"]

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A name, perhaps its type, an assignment sign, and a quoted literal, another name or a bare value.
#: Values may stand on a following line, quoted ones if they are not a key there, others if they are alone on it.
_PAIR = re.compile(r"""(?<![\w.$-])(?P<name>[A-Za-z_][\w.$-]*+)["'\]]*+[?!]?[ \t]*+
                       (?: :[ \t]*+(?P<type>["']?[&*]*+(?:'\w++[ \t]++)?[A-Za-z_][\w.]*+(?:\[[^\]\n=]{0,200}+\]++|<[^>\n=]{0,200}+>++)?
                              (?:[ \t]*+\|[ \t]*+[\w.]++|\[\]|\?)*+["']?)(?=[ \t]++=\s|=["'])[ \t]*+
                         | (?P<plain>string|\[\]byte)[ \t]*+(?==) )?
                       (?: :=|=>|=(?!=)|:(?![:/]) )[ \t]*+
                       (?: (?:\([ \t]*+)?+\\?+(?P<below>\r?\n\s*+)?+(?:[rbufRBUFL@$]{1,2}(?=["']))?
                           (?: \"{3}(?P<long_double>[^"]*+(?:"(?!"")[^"]*+)*+)\"{3} | '{3}(?P<long_single>[^']*+(?:'(?!'')[^']*+)*+)'{3}
                             | "(?P<double>[^"\n]*+)" | '(?P<single>[^'\n]*+)' )
                           (?(below)(?![ \t]*+(?::|=(?!=))))
                         | (?:[|>][+-]?)?+[ \t]*+\r?\n[ \t]++(?P<under>[^\s"',;(){}\[\]:=]++=*+)(?=[;,]?[ \t]*+(?:\r?\n|\Z))
                         | (?P<bare>[^\s"',;(){}\[\]]++)(?!\() )""", re.VERBOSE | re.ASCII)
_VALUES = ("long_double", "long_single", "double", "single", "under", "bare")
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?", re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

#: Tokens of an expression: strings with escapes, brackets, line ends, words and signs.
_TOKEN = re.compile(r"""[ \t]++ | (?:[rbufRBUFL@$]{1,2}(?=["']))?+(?P<quote>(?>'{3}|\"{3}|["']))(?P<string>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
                        | (?P<open>[(\[]) | (?P<close>[)\]]) | (?P<line>\\?\r?\n) | (?P<word>[\w.$]++)
                        | (?P<sign>[=!<>]=|\|\||&&|\?\?|\?:|[^\w\s])""", re.VERBOSE | re.ASCII)
#: Words that may stand beside other words in an expression.
_OPERATORS = {"if", "else", "or", "and", "not", "is", "in", "new", "await"}
#: What a string that is a value of its expression can follow.
_BEFORE_VALUE = {"", "(", "[", ",", "+", "?", ":", "||", "??", "?:", "else", "or"}
#: Brackets within brackets that an expression is followed into.
_DEEPEST = 8
_JOINED = re.compile(r"\s*+\+")
_SEVERAL = re.compile(r"^[ \t]*+(?P<names>[A-Za-z_][\w.]*+(?:[ \t]*+,[ \t]*+[A-Za-z_][\w.]*+)++)[ \t]*+=(?!=)", re.MULTILINE | re.ASCII)
_TARGET = re.compile(r"""(?<![\w.$-])(?P<name>[A-Za-z_][\w.$-]*+)["'\]]*+[ \t]*+(?::[^=\n"'(:]{1,200}+(?==\s))?+(?::=|=>|=(?!=)|:(?![:/]))""", re.ASCII)
_CALL = re.compile(r"(?<![\w.$])(?P<name>[A-Za-z_$][\w.$]*+)(?=\()", re.ASCII)
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+(?P<value>[^<>\s]++)\s*+</", re.ASCII)
_KEY = re.compile(r"[A-Za-z_.]+")

#: Weight of each word of a name; a name is sensitive from 1 on.
SENSITIVE = {"password": 2, "passwd": 2, "pwd": 2, "passphrase": 2, "secret": 2, "credential": 2, "credentials": 2,
             "token": 1, "apikey": 2, "auth": 1, "private": 0.5, "api": 0.5, "access": 0.5, "key": 0.5, "signing": 0.5,
             "encryption": 0.5, "public": -2, "count": -2, "length": -2, "max": -2, "min": -2, "url": -2, "path": -2,
             "file": -2, "type": -2, "name": -2, "id": -1, "hint": -2, "policy": -2, "expiry": -2, "timeout": -2}
#: Bits that a literal must hold, by the frequencies of its own characters.
LEAST_BITS = 16
_PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|redacted|your[_-]|^(?:true|false|null|none|undefined)$"
                          r"|^[x*.\-_]+$|^<.*>$|^\$?\{.*\}$|\s")


def _is_sensitive(name: str) -> bool:
    return sum(SENSITIVE.get(part.lower(), 0) for part in _NAME_PARTS.findall(name)) >= 1


def _is_secret(literal: str) -> bool:
    counts = Counter(literal)
    bits = -sum(n * math.log2(n / len(literal)) for n in counts.values())
    return len(literal) >= 6 and bits >= LEAST_BITS and not _PLACEHOLDER.search(literal)


def _values(text: str, position: int, call: bool = False) -> list[list[tuple[str, int, int]]]:
    """Strings that the expression at ``position`` may yield: value and range, for each of its parts between commas.

    Strings joined with ``+`` or side by side are one value.  The expression
    ends with its line, unless a bracket or an operator is open, at an
    assignment, at two words that no operator links, and with its brackets if it is a
    ``call``.  Arguments that read like keys (letters only) are no values.
    """
    parts, depth, before, open_value, asked = [[]], 0, "", False, False
    while match := _TOKEN.match(text, position):
        position, kind, token = match.end(), match.lastgroup, match[0]
        if kind == "string":
            start, end = match.span("string")
            if open_value and before in ("+", "string"):
                value, first, _ = parts[-1].pop()
                parts[-1].append((value + match["string"], first, end))
            elif before in _BEFORE_VALUE and not (depth and not call and _KEY.fullmatch(match["string"])):
                parts[-1].append((match["string"], start, end))
                open_value = True
            before = "string"
        elif kind == "line":
            if not (depth or before == "+" or token[0] == "\\" or (before == "string" and _JOINED.match(text, position))):
                break
        elif kind == "open":
            depth, before, open_value = depth + 1, token, False
            if depth > _DEEPEST:
                break
        elif kind == "close":
            depth, before, open_value = depth - 1, token, False
            if depth < 0 or (call and not depth):
                break
        elif kind == "word":
            if before == "word" and token not in _OPERATORS:
                break
            before, open_value = token if token in _OPERATORS else "word", False
        elif kind == "sign":
            if token in "=;{}" or (token == ":" and not asked):
                break
            asked |= token == "?"
            if token == "," and not depth:
                parts.append([])
            before, open_value = "" if token == "," and not depth else token, open_value and token == "+"
    return parts


def _expressed(text: str) -> Iterator[tuple[str, int, int]]:
    """Values of expressions that are assigned to sensitive names, passed to calls of them, or held by their elements."""
    for match in _TARGET.finditer(text):
        if _is_sensitive(match["name"]):
            yield from _values(text, match.end())[0]
    for match in _SEVERAL.finditer(text):
        names = match["names"].split(",")
        if any(map(_is_sensitive, names)):
            for name, values in zip(names, _values(text, match.end())):
                yield from values if _is_sensitive(name) else ()
    for match in _CALL.finditer(text):
        if _is_sensitive(match["name"]):
            yield from (value for part in _values(text, match.end(), call=True) for value in part)
    for match in _ELEMENT.finditer(text):
        if _is_sensitive(match["name"]):
            yield match["value"], *match.span("value")


def _assigned(text: str) -> tuple[set[tuple[int, int]], set[int]]:
    """Character ranges of the literals that reach a sensitive name, and where types of names begin."""
    known: dict[str, tuple[str, int, int]] = {}
    found, types, later = set(), set(), []
    for match in _PAIR.finditer(text):
        group = next(name for name in _VALUES if match[name] is not None)
        literal = match[group].strip() if group.startswith("long") else match[group]
        start = match.start(group) + match[group].find(literal)
        value = (literal, start, start + len(literal))
        reference = _REFERENCE.fullmatch(literal) if group in ("bare", "under") else None
        sensitive = _is_sensitive(match["name"]) or _is_sensitive(match["type"] or "")
        if reference:
            if sensitive and reference[1] not in known:
                later.append(reference[1])
            value = known.get(reference[1], value if not reference[1].isalpha() else None)
        if match["type"] and not re.search("[0-9]", match["type"]):  # else it may be a value
            types.add(match.start("type") + (match["type"][0] in "\"'"))
        if value:
            known[match["name"]] = value
            if sensitive and _is_secret(value[0]):
                found.add(value[1:])
    found.update(known[name][1:] for name in later if name in known and _is_secret(known[name][0]))
    return found, types


def _outermost(ranges: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges, in order, that lie in no other."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if not out or b > out[-1][1]:
            out.append((a, b))
    return out


def spans_of(text: str) -> list[dict]:
    """All spans of a text in order: kind, range, and where the secret value itself begins.

    Where a keyword is only followed by its type, the value is empty and begins at the end.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    if any(sign in text for sign in "=:(<"):
        literals, types = _assigned(text)
        literals.update(value[1:] for value in _expressed(text) if _is_secret(value[0]))
        found = [(kind, a, b, b if kind == "assign" and value in types else value) for kind, a, b, value in found]
        covered = [(value, end) for kind, _, end, value in found if kind == "assign"]
        found += [("literal", a, b, a) for a, b in _outermost(literals)
                  if not any(x <= a and b <= y for x, y in covered)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "value"), s)) for s in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``: kind, start and end in characters (end
    exclusive), and ``value``, where the secret itself begins.  Kinds:
    ``assign`` (a credential keyword with a value), ``access`` (cloud access
    key ids), ``hex`` (long hexadecimal runs) and ``literal`` (literals that
    reach a sensitive name through assignments).  Null and empty texts have no
    spans.  Other columns are ignored; repeated rows give repeated results.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": [spans_of(text or "") for text in frame["text"]]})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long,value:long>>")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and digests of the spans, per document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(docs).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def masked(text: str, mark: str) -> str:
    """``text`` with every secret value replaced by ``mark``."""
    kept, position = [], 0
    for span in sorted((s for s in spans_of(text) if s["value"] < s["end"]), key=lambda s: s["value"]):
        if span["value"] >= position:
            kept += [text[position:span["value"]], mark]
        position = max(position, span["end"])
    return "".join([*kept, text[position:]])


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret value replaced by ``mark``; ``n_chars``, if there, follows the text."""
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else masked(text, mark), na_action=None)
    out = docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets_report(read_table(spark, tables_dir, "documents"))
