"""Per-column conversions of raw trade reports: ids, condition lists and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.codes import EXCLUDED_CONDITIONS, MAX_UINT64, PARTICIPANT_CODES, TAPE_CODES

# One condition code: an integer from 0 to 255, leading zeros allowed.
_CODE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# A bracketed comma list of codes, spaces allowed around each item.
_CONDITION_LIST = rf"^\[\s*({_CODE}\s*(,\s*{_CODE}\s*)*)?\]$"
# An excluded code as an item of a well-formed list.
_EXCLUDED_ITEM = r"[\[,]\s*0*(" + "|".join(str(c) for c in EXCLUDED_CONDITIONS) + r")\s*[,\]]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trade_id(raw_id) -> Column:
    """Unsigned 64-bit trade id.

    Text of digits only whose value fits in 64 bits is kept as that number.
    Any other text is replaced by the first 64 bits of the MD5 digest of its
    UTF-8 bytes, read as an unsigned integer, so that every trade carries a
    numeric id.  Ids are not unique and are never used to de-duplicate.
    """
    raw_id = _col(raw_id)
    digits = F.regexp_replace(raw_id, r"^0+(?=[0-9])", "")
    fits = raw_id.rlike(r"^[0-9]+$") & (
        (F.length(digits) < 20) | ((F.length(digits) == 20) & (digits <= F.lit(MAX_UINT64)))
    )
    hashed = F.conv(F.substring(F.md5(raw_id), 1, 16), 16, 10)
    return F.when(fits, digits).otherwise(hashed).cast("decimal(20,0)")


def conditions_well_formed(raw) -> Column:
    """True when a raw condition list is null, empty, or a bracketed list of codes 0-255."""
    raw = _col(raw)
    return raw.isNull() | (raw == "") | raw.rlike(_CONDITION_LIST)


def raw_has_excluded_condition(raw) -> Column:
    """True when a well-formed raw condition list holds a code that keeps the trade out of bars.

    Matches the list text directly, which is exact for well-formed lists and
    avoids building an array per row.
    """
    return F.coalesce(_col(raw).rlike(_EXCLUDED_ITEM), F.lit(False))


def parse_conditions(raw) -> Column:
    """Condition codes of a well-formed list as array<smallint>; null and empty give []."""
    raw = _col(raw)
    inner = F.regexp_replace(raw, r"[\[\]\s]", "")
    parsed = F.transform(F.split(inner, ","), lambda x: x.try_cast("smallint"))
    empty = F.array().cast("array<smallint>")
    return F.when(raw.isNull() | (inner == ""), empty).otherwise(parsed)


def participant_known(code) -> Column:
    return _col(code).isin(PARTICIPANT_CODES)


def tape_known(code) -> Column:
    return _col(code).isin(TAPE_CODES)


def invalid_reason(exchange="exchange", trf_id="trf_id", tape="tape", conditions="conditions") -> Column:
    """First failed check of a raw trade row, or null when the row is valid.

    Checks run in the order exchange, trf_id, tape, conditions.
    """
    return (
        F.when(~F.coalesce(participant_known(exchange), F.lit(False)), F.lit("exchange"))
        .when(_col(trf_id).isNotNull() & ~participant_known(trf_id), F.lit("trf_id"))
        .when(~F.coalesce(tape_known(tape), F.lit(False)), F.lit("tape"))
        .when(~conditions_well_formed(conditions), F.lit("conditions"))
    )


def is_valid(exchange="exchange", trf_id="trf_id", tape="tape", conditions="conditions") -> Column:
    return invalid_reason(exchange, trf_id, tape, conditions).isNull()


def excluded_array() -> Column:
    return F.array(*[F.lit(c).cast("smallint") for c in EXCLUDED_CONDITIONS])


def has_excluded_condition(conditions="conditions") -> Column:
    """True when a parsed condition list holds a code that keeps the trade out of bars."""
    return F.coalesce(F.arrays_overlap(_col(conditions), excluded_array()), F.lit(False))


def is_eligible(correction="correction", price="price", conditions="conditions") -> Column:
    """Trades that count for bars: uncorrected, non-zero price, no excluded condition.

    ``conditions`` must be a parsed list; ``correction`` may still be null
    (read as 0).
    """
    return (
        (F.coalesce(_col(correction), F.lit(0)) == 0)
        & (_col(price) != 0)
        & ~has_excluded_condition(conditions)
    )
