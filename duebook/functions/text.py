"""Text formatting and normalisation. The accounting system treats empty strings as null."""

from __future__ import annotations

# Spanish letters whose diacritics are stripped when comparing names.
_ACCENTED_CHARS = "áéíóúüñ"
_UNACCENTED_CHARS = "aeiouun"


def filled(text: str) -> str:
    """Convert an empty string to null. Whitespace-only strings are preserved."""
    return f"nullif({text}, '')"


def format_document_number(series: str, number: str) -> str:
    """Concatenate a document's series and number, using 0 for a null number."""
    return f"concat_ws('', {series}, CAST(coalesce({number}, 0) AS STRING))"


def type_label(type_id: str, description: str) -> str:
    """Format a document type for reports as ``<id>-<description>``."""
    return f"concat(CAST({type_id} AS STRING), '-', coalesce({description}, ''))"


def display_name(
    is_company: str, surname: str, first_name: str, middle_name: str
) -> str:
    """Format a party's name to match the accounting system.

    Companies use their legal name, falling back to their trade name. A person's name parts are
    concatenated, with the single stored surname repeated in place of the customary two.
    """
    company_name = f"coalesce({filled(surname)}, {first_name})"
    person_name = f"concat_ws('', repeat({surname}, 2), {first_name}, {middle_name})"
    return filled(f"IF({is_company}, {company_name}, {person_name})")


def normalise_series(series: str) -> str:
    """Trim and uppercase an invoice series, treating null as an empty string."""
    return f"upper(trim(coalesce({series}, '')))"


def normalise_name(*parts: str) -> str:
    """Join and lowercase name parts, strip Spanish accents, and keep only letters and digits."""
    unaccented = f"translate(lower(concat_ws('', {', '.join(parts)})), '{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}')"
    return rf"regexp_replace({unaccented}, r'[^\p{{L}}\p{{Nd}}]', '')"
