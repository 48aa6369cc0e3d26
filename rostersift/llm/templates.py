"""Text templates that replace numbers, units, names and pronouns with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
PRONOUN = "<pronoun>"

# English vocabulary for each placeholder type. Names are detected by capitalization, and
# pronouns are replaced too because they vary with the name.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
UNIT_SIGNS = (
    "$ € £ ¥ % ° mm cm m km ft mg g kg lb lbs oz ml l mph kph sec min h hr hrs".split()
)
UNIT_NOUNS = (
    """dollar cent euro pound yen percent degree millimeter centimeter meter kilometer
    millimetre centimetre metre kilometre yard mile gram kilogram ounce ton milliliter liter litre
    gallon second minute hour day week month year""".split()
)
IRREGULAR_UNIT_NOUNS = "inch inches foot feet".split()
PRONOUNS = "he she him her his hers himself herself".split()
# English words that are capitalized because they start a sentence or prompt, and are not names.
SENTENCE_OPENERS = (
    """a an the this that these those each every all some no there it its i we you
    they their my our your what which who whom whose when where why how is are was were do does did
    has have had can could would should if then and but or so as because while after before in on
    at of to for from with by yesterday today tomorrow now question answer name find calculate
    compute solve evaluate simplify convert determine write explain describe list give given choose
    select translate suppose assume consider let""".split()
)

# Scripts written without spaces, plus the kana marks that Unicode assigns to no specific script.
_UNSPACED = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    r"ーｰﾞﾟ"
)
# Match ASCII first to skip the script lookup for most letters.
_SPACED_RUN = r"(?:[a-zA-Z]++|[\p{L}\p{M}&&[^" + _UNSPACED + "]])++"
# A word is a run of letters, one letter of an unspaced script with its combining marks, a number
# with its separators, or a unit symbol. Everything else is ignored.
WORD = _SPACED_RUN + r"|\p{L}\p{M}*+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"

UNITS = [
    *UNIT_SIGNS,
    *IRREGULAR_UNIT_NOUNS,
    *UNIT_NOUNS,
    *(f"{noun}s" for noun in UNIT_NOUNS),
]


def placeholder(word: Column, lowered: Column) -> Column:
    """Return the typed placeholder for a word, or null for an ordinary word."""
    first_char = F.ascii(word)
    return (
        F.when(first_char.between(ord("0"), ord("9")), NUMBER)
        .when(
            lowered.isin(*NUMBER_WORDS, *UNITS, *PRONOUNS),
            F.when(lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(PRONOUNS), PRONOUN)
            .otherwise(UNIT),
        )
        .when((first_char != F.ascii(lowered)) & ~lowered.isin(SENTENCE_OPENERS), NAME)
    )


def with_templates(df: DataFrame) -> DataFrame:
    """Add the original and lowercase words of ``text``, with their plain and template hashes."""

    def hash_template_word(word: Column, lowered: Column) -> Column:
        return F.xxhash64(F.coalesce(placeholder(word, lowered), lowered))

    return (
        df.withColumn("written", F.regexp_extract_all("text", F.lit(WORD), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("plain", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("template", F.zip_with("written", "words", hash_template_word))
    )


def window_hash(column_name: str, width: int) -> Column:
    """Hash ``width`` elements of the ``plain`` or ``template`` column, starting at index ``at``."""
    elements = (F.get(column_name, F.col("at") + offset) for offset in range(width))
    return F.xxhash64(F.lit(column_name == "plain"), F.lit(width), *elements)
