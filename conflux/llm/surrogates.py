"""Personal data in texts, replaced by surrogates of the same kind.

Each detected entity gets a replacement that depends only on a secret key and the entity itself, so
the same number or address has the same surrogate wherever it occurs, however it is written:

- phone, card and other long numbers keep their punctuation, length and leading digits; the digits
  that identify are permuted by a keyed Feistel network, and cards get a right check digit again,
- network addresses are permuted likewise and stay valid; those of eight groups move to the range for examples,
- bank accounts are permuted too, and their check digits stay right, or wrong,
- e-mail addresses get a new name of their own at an example domain,
- secrets become keyed characters of the same length and alphabet,
- names after a title get first and last names of the title's gender and the name's script.

A permutation never gives two entities one surrogate. Names come from short lists, so they are distinct and
consistent within a document only: each is checked against those already given there and moves on to the next
free one, and a last name alone follows the full name that has it.

Everything is a column expression; texts without entities are passed through.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.once import with_column_once
from conflux.session import read_table

_TITLE = r"(?:Mr\.?|Mrs\.?|Ms\.?|Miss|Dr\.?|Prof\.?|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?\.|Господин|Госпожа|г-н|г-жа)"

#: What counts as an entity, by kind, in order of preference where several could start. The patterns
#: have one group each and never backtrack into long runs.
PATTERNS = {
    "email": r"[\w.%+-]{1,64}+(?<![.])@(?:[A-Za-z0-9-]{1,63}+\.)+[A-Za-z]{2,24}",
    "address": r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\w|\.\d)",
    "long address": r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9A-Fa-f]{32,}+|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:ghp|gho|ghs)_[A-Za-z0-9]{36}"
    r"|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+)(?![A-Za-z0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z]{4}(?: ?\d{4}){2,4} ?\d{2}|(?: ?\d{4}){3,7}(?: ?\d{1,3})?)(?![A-Za-z0-9])",
    "card": r"(?<![\w.+-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}"
    r"|\(\d{2,5}\)[ .-]?\d{3,4}(?:[ .-]?\d{2,5}){1,2}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|(?<![/:+-])(?=(?:[ /-]?\d){9,15}(?![ /-]?\d))(?:00\d{1,3}[ -]\d{1,5}[ -]\d{2,8}|0\d{1,4}[ /-]\d{3,8})(?:[ -]\d{2,5}){0,3})(?!\w)",
    "name": rf"(?<!\w){_TITLE}(?: (?!{_TITLE} )(?:(?:\p{{Lu}} )*+\p{{Lu}}[\p{{L}}'-]{{1,30}}+|(?:\p{{Lu}}\.-?)++(?:\p{{Lu}}[\p{{L}}'-]{{1,30}}+)?+))++",
}

#: Surrogate names by gender and script.
FIRST_NAMES = {
    "f latin": "Ada Alba Carla Clara Elena Emma Eva Greta Helen Ida Julia Laura Lena Lucia Maria Nora Olga Paula Rosa Vera",
    "m latin": "Adam Albert Anton Bruno Carl Daniel David Emil Felix Hugo Ivan Jonas Leo Lucas Martin Max Oscar Paul Simon Victor",
    "f cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия",
    "m cyrillic": "Антон Борис Виктор Денис Иван Лев Максим Олег Павел Роман",
}
LAST_NAMES = {
    "f latin": "Arden Baker Castell Dorn Ebner Falk Grant Hale Iverson Jansen Keller Lorens Mercer Norden Orwin Palmer Quist Rivers Stone Winter",
    "f cyrillic": "Белова Громова Зимина Котова Лескова Миронова Носова Орлова Попова Титова",
    "m cyrillic": "Белов Громов Зимин Котов Лесков Миронов Носов Орлов Попов Титов",
}
LAST_NAMES["m latin"] = LAST_NAMES["f latin"]
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _number(key: str, parts: str) -> str:
    """A keyed 48-bit number from SQL text expressions."""
    return f"cast(conv(substr(sha2(concat_ws('|', {key}, {parts}), 256), 1, 12), 16, 10) as bigint)"


def _permuted(left: str, right: str, half: int, key: str, kind: str) -> str:
    """A permutation of pairs of numbers below `half`, as an array of two, by four Feistel rounds."""
    return (
        f"aggregate(sequence(1, 4), array({left}, {right}), (halves, round) -> array(halves[1], "
        f"(halves[0] + {_number(key, f'{kind!r}, round, halves[1]')}) % {half}L))"
    )


def _digits_replaced(entity: str, digits: str) -> str:
    """`entity` with its digits replaced in order by those of `digits`."""
    return (
        f"aggregate(split({entity}, ''), struct('' as done, 1 as next), (state, letter) -> if(letter rlike '[0-9]', "
        f"struct(concat(state.done, substr({digits}, state.next, 1)) as done, state.next + 1 as next), "
        "struct(concat(state.done, letter) as done, state.next as next)), state -> state.done)"
    )


def _with(value: str, name: str, body: str) -> str:
    """SQL for `body` with `name` standing for `value`, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _number_surrogate(key: str, kind: str, check_digit: bool) -> str:
    """Permute the last ten digits (before the check digit), or the last six of a shorter number."""
    tail = 1 if check_digit else 0
    size = f"if(length(digits) >= {10 + tail}, 5, 3)"
    body = f"substr(digits, 1, length(digits) - {tail})"
    changed = []
    for half in (5, 3):
        left = f"cast(substr(body, -{2 * half}, {half}) as bigint)"
        right = f"cast(substr(body, -{half}) as bigint)"
        changed.append(
            _with(
                _permuted(left, right, 10**half, key, kind),
                "halves",
                f"concat(substr(body, 1, length(body) - {2 * half}), lpad(cast(halves[0] as string), {half}, '0'), "
                f"lpad(cast(halves[1] as string), {half}, '0'))",
            )
        )
    new = _with(body, "body", f"if({size} = 5, {changed[0]}, {changed[1]})")
    if check_digit:
        doubled = "cast(substr(new, -place, 1) as int) * (1 + place % 2)"
        total = f"aggregate(sequence(1, length(new)), 0, (total, place) -> "
        total += f"total + cast(({doubled}) div 10 as int) + ({doubled}) % 10)"
        new = _with(new, "new", f"concat(new, cast((10 - {total} % 10) % 10 as string))")
    return _with(
        "regexp_replace(entity, '[^0-9]', '')", "digits", _with(new, "fresh", _digits_replaced("entity", "fresh"))
    )


def _address_surrogate(key: str) -> str:
    parts = "cast(split(entity, '[.]')[{}] as bigint)"
    left, right = (f"{parts.format(i)} * 256 + {parts.format(i + 1)}" for i in (0, 2))
    return _with(
        _permuted(left, right, 1 << 16, key, "address"),
        "halves",
        "concat_ws('.', halves[0] div 256, halves[0] % 256, halves[1] div 256, halves[1] % 256)",
    )


def _long_address_surrogate(key: str) -> str:
    """An address for examples, the same however zeros are left out of the entity."""
    groups = "filter(split(coalesce(get(sides, {}), ''), ':'), part -> part <> '')"
    whole = _with(groups.format(0), "first", _with(groups.format(1), "last", (
        "array_join(transform(concat(first, array_repeat('0', 8 - size(first) - size(last)), last), part -> lpad(part, 4, '0')), ':')"
    )))
    new = _with(whole, "plain", f"sha2(concat_ws('|', {key}, 'long address', plain), 256)")
    new = _with(new, "hashed", "concat('2001:db8:', array_join(transform(sequence(0, 5), i -> substr(hashed, 4 * i + 1, 4)), ':'))")
    return _with("split(lower(entity), '::')", "sides", new)


def _account_surrogate(key: str) -> str:
    """A permuted account number whose check digits are as far from the right ones as before."""
    def remainder(account: str) -> str:
        return (
            f"aggregate(split(concat(substr({account}, 5), substr({account}, 1, 2)), ''), 0, (rest, letter) -> "
            "if(letter rlike '[0-9]', rest * 10 + ascii(letter) - 48, rest * 100 + ascii(letter) - 55) % 97)"
        )

    # Two digits follow the rearranged number, where the check digits belong.
    apart = f"100 * ({remainder("replace(entity, ' ', '')")} - {remainder("replace(moved, ' ', '')")})"
    check = "cast(substr(entity, 3, 2) as int)"
    check = f"if({check} between 2 and 98, 2 + pmod({check} - 2 + {apart}, 97), {check})"
    new = f"concat(substr(moved, 1, 2), lpad(cast({check} as string), 2, '0'), substr(moved, 5))"
    return _with(_number_surrogate(key, "account", check_digit=False), "moved", new)


def _email_surrogate(key: str) -> str:
    return f"concat('user.', substr(sha2(concat_ws('|', {key}, 'email', lower(entity)), 256), 1, 20), '@example.com')"


def _secret_surrogate(key: str) -> str:
    """Keyed hexadecimal characters; a known prefix stays, upper case stays upper case."""
    plain = "if(entity rlike '^[0-9A-Fa-f]+$', lower(entity), entity)"
    stream = (
        f"array_join(transform(sequence(0, length(entity) div 128), part -> sha2(concat_ws('|', {key}, 'secret', part, {plain}), 512)), '')"
    )
    prefix = r"regexp_extract(entity, '^(AKIA|ASIA|gh[pos]_|sk-|xox[abprs]-)?', 0)"
    new = f"substr({stream}, 1, length(entity) - length({prefix}))"
    return f"concat({prefix}, if(entity rlike '^(A[KS]IA|[0-9]*[A-F][0-9A-F]*$)', upper({new}), {new}))"


def _names(lists: dict[str, str], kind: str) -> str:
    cases = " ".join(f"when {_quoted(group)} then {_quoted(names)}" for group, names in lists.items())
    return f"split(case {kind} {cases} end, ' ')"


def _name_surrogates(key: str) -> str:
    """A map from each name of a document, without its title, to its surrogate.

    A name starts at a keyed place in the list of all first and last names of its group and takes
    the first surrogate that no earlier name of the document has.
    """
    group = f"concat(if(entity rlike '^({FEMALE_TITLES})', 'f', 'm'), if(name rlike '[А-я]', ' cyrillic', ' latin'))"
    candidate = (
        "concat_ws(' ', if(instr(name, ' ') > 0, firsts[cast((start + step) % size(firsts) as int)], null), "
        "lasts[cast(((start + step) div size(firsts)) % size(lasts) as int)])"
    )
    free = f"filter(transform(sequence(0, 400), step -> {candidate}), new -> not array_contains(map_values(given), new))"
    pick = _with(
        group, "kind",
        _with(_names(FIRST_NAMES, "kind"), "firsts", _with(_names(LAST_NAMES, "kind"), "lasts", _with(
            _number(key, "'name', name"), "start", f"coalesce(({free})[0], concat('N. ', substr(sha2(name, 256), 1, 12)))"
        ))),
    )
    # A last name alone takes that of the first full name with it; full names therefore come first.
    known = "split(get(filter(map_entries(given), one -> endswith(one.key, concat(' ', name))), 0).value, ' ')"
    pick = f"coalesce(element_at({known}, -1), {pick})"
    named = _with("substr(entity, instr(entity, ' ') + 1)", "name", f"if(map_contains_key(given, name), given, map_concat(given, map(name, {pick})))")
    people = f"filter(__found, entity -> entity rlike {_quoted(_whole('name'))})"
    people = _with(people, "all", "concat(filter(all, entity -> entity like '% % %'), filter(all, entity -> entity not like '% % %'))")
    return f"aggregate({people}, cast(map() as map<string, string>), (given, entity) -> {named})"


def entities(text: Column) -> Column:
    """All entities of a text in order, as they are written there; null for a null text."""
    return F.regexp_extract_all(text, F.lit(f"({'|'.join(PATTERNS.values())})"), F.lit(1))


def with_surrogates(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace the personal data in a text column and add n_entities, the number of replacements.

    All other columns and rows stay as they are; a null text stays null and has no entities. A column
    named n_entities is replaced. `key` is secret: with it, surrogates can be linked to entities.
    """
    secret = _quoted(key)
    kinds = {
        "email": _email_surrogate(secret),
        "address": _address_surrogate(secret),
        "long address": _long_address_surrogate(secret),
        "secret": _secret_surrogate(secret),
        "account": _account_surrogate(secret),
        "card": _number_surrogate(secret, "card", check_digit=True),
        "social": _number_surrogate(secret, "social", check_digit=False),
        "phone": _number_surrogate(secret, "phone", check_digit=False),
    }
    cases = " ".join(f"when entity rlike {_quoted(_whole(kind))} then {new}" for kind, new in kinds.items())
    name = "concat(substr(entity, 1, instr(entity, ' ')), __people[substr(entity, instr(entity, ' ') + 1)])"
    own = [name for name in documents.columns if name != "n_entities"]
    held = documents.select(*own)
    held = with_column_once(held, "__found", F.coalesce(entities(F.col(text_column)), F.array().cast("array<string>")))
    held = with_column_once(held, "__people", F.expr(_name_surrogates(secret)))
    between = f"split(`{text_column}`, {_quoted('|'.join(PATTERNS.values()))}, -1)"
    # A name that was once introduced by a title is also replaced where it stands alone, full names first.
    again = r"""aggregate(map_entries(__people), text, (text, one) -> regexp_replace(
        text, concat('(?<![\\p{L}])', replace(one.key, '.', '[.]'), '(?![\\p{L}])'), one.value))"""
    rebuilt = (
        f"if(size(__found) = 0, `{text_column}`, array_join(flatten(zip_with({between}, "
        f"transform(__found, entity -> case {cases} else {name} end), "
        f"(text, new) -> array({again}, coalesce(new, '')))), ''))"
    )
    return held.select(
        *[F.expr(rebuilt).alias(name) if name == text_column else F.col(f"`{name}`") for name in own],
        F.size("__found").cast("long").alias("n_entities"),
    )


def _whole(kind: str) -> str:
    """The pattern of a kind for an entity on its own."""
    return f"^(?:{PATTERNS[kind]})$"


def surrogate_key(spark: SparkSession) -> str:
    """The secret of this deployment, from spark.conflux.surrogateKey.

    Where none is set, the session gets a random one: surrogates then agree within it, but not with others'.
    """
    name = "spark.conflux.surrogateKey"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return with_surrogates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key(spark))
