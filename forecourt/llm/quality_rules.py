"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

Lines fail for one of these reasons:

* *navigation*: menu bars, that is words set apart by ``|``, ``>`` or bullets;
* *symbols*: a third of the words or more carry markup or filler symbols;
* *shouting*: half of the words or more end in exclamation marks and nothing is in lower case;
* *repetition*: a long line made of few distinct words;
* *boilerplate*: lines that consist mostly of cookie notices, script warnings, sharing
  prompts or rights notices, in English, German, French or Spanish;
* *punctuation*: a long line without any sentence punctuation.

A document is rejected if it is too short, repeats itself too much, or loses more
than ``max_lost`` of its words to failed lines.  Null and empty texts have no words
and are rejected as too short.  Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.text_hash import BASE, Words, chunks, hash_words, mix

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.3

SYMBOLS = b"#*$%&|<>"
SEPARATORS = frozenset(x.encode() for x in "| > » • · / - –".split())
SYMBOL_WORD = re.compile(rb"[#*$%&<>]")
SENTENCE_MARK = re.compile("[.!?:;,]|…|。|！|？|，|؟|।".encode())
# Notices may stand anywhere in a line; prompts start it, or start after a mark.
NOTICES = (
    rb"(?:(?:copyright|\(c\)|\xc2\xa9).{0,80}?)?all rights reserved"
    rb"|(?:(?:this|our) (?:web)?site uses|we use) cookies(?: (?:to|for|on) (?:improve|enhance|give|offer|provide|ensure|personali[sz]e|our|this|your|analy[sz]e|make sure)\b.*)?"
    rb"|by (?:using|continuing|browsing)\b.*\b(?:cookies|terms of (?:use|service)|privacy policy)|uses? cookies|accept (?:all )?cookies"
    rb"|(?:(?:read|see|view) )?(?:our )?(?:cookie (?:policy|settings)|privacy policy|terms of (?:use|service))"
    rb"|(?:please )?enable javascript(?: (?:to|in) (?:view|use|continue|your|run)\b.*)?|javascript is disabled(?: in your browser)?|skip to (?:main )?content"
)
PROMPTS = (
    rb"(?:please )?click here(?: (?:to|for) (?:read|see|view|learn|find|download|subscribe|more|details|continue)\b.*)?|read more(?: about\b.*)?"
    rb"|share (?:this(?: (?:article|page|post|story|video))?(?: on \w+)?|on \w+)|subscribe to (?:our|the|this) (?:\w+ )?(?:newsletter|channel|blog|feed|podcast|mailing list)"
    rb"|sign up(?: (?:for|to) (?:our|the|a) (?:\w+ )?(?:newsletter|account|updates|mailing list))?(?: (?:now|today|here))?"
    rb"|log in(?: (?:to|or) (?:your account|comment|reply|post|vote|continue|sign up|register))?(?: (?:now|here))?"
)
# The same in German, French and Spanish.
OTHER_NOTICES = (
    "(?:(?:copyright|©).{0,80}?)?(?:alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)",
    "(?:wir|diese (?:web)?(?:seite|site)) (?:verwenden|verwendet|nutzen|nutzt|benutzt) cookies(?:,? (?:um|für|zur)\\b.*)?",
    "(?:ce site(?: web)?|nous) utilis(?:e|ons) des cookies(?:,? (?:pour|afin)\\b.*)?",
    "(?:este sitio(?: web)?|esta (?:página|web)) (?:utiliza|usa) cookies(?:,? (?:para|con el fin)\\b.*)?", "(?:utilizamos|usamos) cookies(?:,? (?:para|con el fin)\\b.*)?",
    "(?:durch|mit) d(?:ie|er) (?:weitere )?nutzung\\b.*\\bcookies(?: zu)?", "en (?:poursuivant|continuant)\\b.*\\bcookies", "(?:al|si) (?:continuar|continúa)\\b.*\\bcookies",
    "(?:alle )?cookies akzeptieren", "accepter (?:tous )?les cookies", "aceptar (?:todas )?las cookies",
    "datenschutz(?:erklärung|hinweise|bestimmungen)", "politique de confidentialité", "política de (?:privacidad|cookies)",
    "nutzungsbedingungen", "conditions (?:générales )?d'utilisation", "(?:condiciones|términos) de uso",
    "(?:bitte )?aktivieren sie javascript(?:,? um\\b.*)?", "(?:veuillez )?activer javascript(?: pour\\b.*)?", "(?:por favor,? )?(?:active|habilite) javascript(?: para\\b.*)?",
    "zum (?:haupt)?inhalt springen", "aller au contenu(?: principal)?", "(?:ir|saltar) al contenido(?: principal)?",
)
OTHER_PROMPTS = (
    "(?:bitte )?(?:hier klicken|klicken sie hier)(?:,? um\\b.*)?", "cliquez ici(?: pour\\b.*)?", "(?:haga|haz) clic aquí(?: para\\b.*)?",
    "(?:mehr |weiter)lesen", "lire (?:la suite|plus)", "(?:leer más|seguir leyendo)",
    "(?:auf \\w+ )?teilen", "partager(?: (?:sur \\w+|cet article))?", "compartir(?: (?:en \\w+|este artículo))?",
    "(?:unseren )?newsletter abonnieren", "(?:abonnez-vous|inscrivez-vous) à notre \\w+", "suscríb(?:ete|ase) a nuestro \\w+",
    "(?:jetzt )?(?:anmelden|einloggen|registrieren)", "(?:se connecter|s'inscrire)", "(?:iniciar sesión|regístr(?:ate|ese))",
)
NOTICES, PROMPTS = (b"|".join([own, *(x.encode() for x in others)]) for own, others in ((NOTICES, OTHER_NOTICES), (PROMPTS, OTHER_PROMPTS)))
BOILERPLATE = re.compile(rb"(?<![\w\x80-\xff])(?:" + NOTICES + rb")(?![\w\x80-\xff])|(?:^(?:[^\w\x80-\xff]|[\xc2\xe2][\x80-\xbf]+)*|[^\w\s,'\x80-\xff]\s*)(?:" + PROMPTS + rb")(?![\w\x80-\xff])")
# Whether a text may hold any of them: a fast test without their surroundings.
ANY_BOILERPLATE = "(?i)" + b"|".join([NOTICES, PROMPTS]).replace(rb"\xc2\xa9", "©".encode()).replace(b" ", rb"\s+").decode()
WORD = re.compile(rb"[\w\x80-\xff]+")

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, base_failed boolean, kept boolean"


def line_fault(line: bytes, words: list[bytes], notices: bool = True) -> str | None:
    """Why a line with words should go, or None.  Without ``notices`` boilerplate isn't looked for."""
    n = len(words)
    if n >= 3:
        bars = sum(map(words.count, SEPARATORS)) if any(len(w) < 4 and w in SEPARATORS for w in words) else 0
        if bars >= 3 and 5 * bars >= n:
            return "navigation"
        if SYMBOL_WORD.search(line) and 3 * sum(1 for w in words if SYMBOL_WORD.search(w)) >= n:
            return "symbols"
        if b"!" in line and line.upper() == line and 2 * sum(w.endswith(b"!") for w in words) >= n:
            return "shouting"
    if n >= 20:
        if 4 * len(set(words)) <= n:
            return "repetition"
        if not SENTENCE_MARK.search(line):
            return "punctuation"
    if not notices:
        return None
    lower = b" ".join(words).lower() if line.isascii() else b" ".join(words).decode("utf-8", "replace").lower().encode()
    if BOILERPLATE.search(lower) and 2 * len(WORD.findall(BOILERPLATE.sub(b" ", lower))) < len(WORD.findall(lower)):
        return "boilerplate"
    return None


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Per document, the words that lie in a run of ``width`` words found twice or more."""
    counts = words.counts
    doc = np.repeat(np.arange(len(counts)), counts)
    n = len(words.hashes) - width + 1
    if n < 2:
        return np.zeros(len(counts), np.int64)
    key = doc[:n].astype(np.uint64)
    for k in range(width):
        key = key * BASE + words.hashes[k : k + n]
    inside = np.flatnonzero(doc[:n] == doc[width - 1 :])
    key = mix(key[inside])
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes), bool)
    for k in range(width):
        covered[inside[found] + k] = True
    return np.bincount(doc[covered], minlength=len(counts))


def judge(texts: pa.Array, max_lost: float = MAX_LOST) -> tuple[list[dict], list[bytes]]:
    """Statistics and verdict of each text, and the text without its failed lines."""
    stats, cleaned = [], []
    notices = pc.fill_null(pc.match_substring_regex(pc.cast(texts, options=pc.CastOptions(pa.large_string(), allow_invalid_utf8=True)), ANY_BOILERPLATE), False).to_pylist()
    for first, _, data, offsets in chunks(texts):
        words = hash_words(data, offsets, lower=False)
        whole = data.tobytes()
        for k, repeated in enumerate(repeated_words(words).tolist()):
            text = whole[offsets[k] : offsets[k + 1]]
            solid = b"".join(text.split())
            n_words = int(words.bounds[k + 1] - words.bounds[k])
            seen: set[bytes] = set()
            good, lost, doubles = [], 0, 0
            for line in text.split(b"\n"):
                if parts := line.split():
                    doubles += line in seen
                    seen.add(line)
                    if line_fault(line, parts, notices[first + k]):
                        lost += len(parts)
                        continue
                good.append(line)
            failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
            stats.append({
                "n_words": n_words,
                "word_chars": len(solid) if solid.isascii() else len(solid.decode("utf-8", "replace")),
                "n_symbols": len(solid) - len(solid.translate(None, SYMBOLS)),
                "n_dup_lines": doubles,
                "n_repeat_words": repeated,
                "n_lost_words": lost,
                "base_failed": failed,
                "kept": not failed and lost <= max_lost * n_words,
            })
            cleaned.append(b"\n".join(good))
    return stats, cleaned


def score_documents(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """``doc_id`` with the statistics and the verdict of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats, _ = judge(batch.column(1), max_lost)
            columns = {name: [s[name] for s in stats] for name in (x.split()[0] for x in STATS.split(", "))}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **columns})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, {STATS}")


def replace_texts(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
    """The batch with new texts, and with ``n_chars``, where it has that column, counted anew."""
    new = pa.array(texts, pa.binary()).cast(pa.string())
    batch = batch.set_column(batch.schema.get_field_index("text"), "text", new)
    if (at := batch.schema.get_field_index("n_chars")) >= 0:
        kind = batch.schema.field(at).type
        batch = batch.set_column(at, "n_chars", pc.utf8_length(new).cast(kind))
    return batch


def clean_documents(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """The documents that pass, with all their columns, their texts without failed lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats, texts = judge(batch.column("text").cast(pa.binary()), max_lost)
            yield replace_texts(batch, texts).filter(pa.array([s["kept"] for s in stats], pa.bool_()))

    return docs.mapInArrow(run, StructType(docs.schema.fields))
