"""Clean documents line by line and reject those that lose too much text.

Three kinds of lines are removed: lines that aren't punctuated like prose,
navigation (menus and link lists) and boilerplate (notices that sites repeat). A
document that keeps less than `least_kept` of its characters is rejected as a
whole, and so is one that is too short or repeats itself too much. Everything is
a Spark expression over one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Words of a window whose repetition within a text counts as repeated text.
WINDOW = 8
LEAST_WORDS = 20
#: In percent of all words.
MOST_REPEATED = 30
#: A finished sentence anywhere in the line (the line itself may be cut off), or an announcement at its end.
SENTENCE_END = r"[.!?…。！？][\"'”’»)\]]*(\s|$)|[:;]\s*$"
#: Marks and symbols that are no letters; prose has few of them.
MARK = r"[!#*$%&|<>{}=_\\/~^+@\[\]]"
MOST_MARKS = 0.15
#: What stands between the links of a menu.
SEPARATOR = r"[|»›•·>]"
#: Notices, calls to act and script remains that sites repeat on many pages, in English, German, French and Spanish.
BOILERPLATE = (r"(?iu)(all rights reserved|copyright|licensed under|cookie|privacy policy|terms of (use|service)|javascript"
               r"|lorem ipsum|click here|read more|sign (in|up)|log in|subscribe|newsletter|share (this|on)|skip to content"
               r"|page not found|powered by"
               r"|alle rechte vorbehalten|datenschutzerkl\u00e4rung|nutzungsbedingungen|hier klicken|weiterlesen|jetzt anmelden|abonnieren"
               r"|zum inhalt springen|seite nicht gefunden"
               r"|tous droits r\u00e9serv\u00e9s|politique de confidentialit\u00e9|conditions d['\u2019]utilisation|cliquez ici|lire la suite|se connecter"
               r"|s['\u2019]abonner|aller au contenu|page introuvable"
               r"|todos los derechos reservados|pol\u00edtica de privacidad|t\u00e9rminos de uso|haga clic aqu\u00ed|leer m\u00e1s|iniciar sesi\u00f3n"
               r"|suscr\u00edb(ete|ase)|ir al contenido|p\u00e1gina no encontrada)")


def is_navigation(line: Column) -> Column:
    """At least two separators, and one for every four words or more."""
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    return (separators >= 2) & (4 * separators >= F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")))


def is_boilerplate(line: Column) -> Column:
    """A notice, unless the line is long: prose may speak of such things."""
    return (F.length(line) <= 200) & line.rlike(BOILERPLATE)


def is_unpunctuated(line: Column) -> Column:
    """No finished sentence, or more marks than prose has."""
    return ~line.rlike(SENTENCE_END) | (F.regexp_count(line, F.lit(MARK)) > MOST_MARKS * F.length(line))


def measure(docs: DataFrame, text_col: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = (docs.withColumn("__words", F.array_remove(F.split(text, SPACE), ""))
             .withColumn("n_words", F.size("__words").cast("long"))
             .withColumn("__windows", F.when(F.col("n_words") > WINDOW, F.transform(
                 F.sequence(F.lit(1), F.size("__words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("__words", i, WINDOW)))))
             # windows next to their equals once sorted; texts without any are done here
             .withColumn("__sorted", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(
                 F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    same = lambda entry, k: F.coalesce(F.get(F.col("__sorted"), k)["h"] == entry["h"], F.lit(False))
    steps = steps.withColumn("__again", F.array_sort(F.transform(
        F.filter("__sorted", lambda entry, k: same(entry, k - 1) | same(entry, k + 1)), lambda entry: entry["i"])))
    fresh = F.transform("__again", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("__again"), k + 1) - i, F.lit(WINDOW))))
    return (steps.withColumns({
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(fresh, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")})
        .drop("__words", "__windows", "__sorted", "__again"))


def clean_lines(docs: DataFrame, least_kept: float = 0.5, text_col: str = "text") -> DataFrame:
    """Remove bad lines and judge each document.

    Returns every row and column of `docs` with the cleaned text and the columns
    of `measure` (taken before cleaning), base_failed (too short or too
    repetitive), n_lines_removed and kept; these replace input columns of the same
    name. Blank lines stay. Null and empty texts stay as they are and are not kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_lines_removed", "kept"]
    bad = lambda line: line.rlike(r"[^\x20\x09-\x0D]") & (is_navigation(line) | is_boilerplate(line) | is_unpunctuated(line))
    text = F.col(text_col)
    return (measure(docs.drop(*added), text_col)
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
            .withColumn("__good", F.filter(F.split(text, "\n"), lambda line: ~bad(line)))
            .withColumn("n_lines_removed", F.coalesce(F.size(F.split(text, "\n")) - F.size("__good"), F.lit(0)))
            .withColumn("__cleaned", F.array_join("__good", "\n"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.length("__cleaned") >= least_kept * F.length(text), F.lit(False)))
            .withColumn(text_col, F.col("__cleaned")).drop("__good", "__cleaned"))
