"""Domain constants for the register: event types, their source columns, and values used in business rules."""

from typing import NamedTuple


class EventSource(NamedTuple):
    """Source columns in a register table for an event's date, subtype and result."""

    date: str
    subtype: str
    result: str | None = None


APPLICATION = "application"
CANCELLATION = "cancellation"
CATEGORY_CHANGE = "category_change"
CONVOCATION = "convocation"
INTERVENTION = "intervention"
INTERVIEW = "interview"
REFERRAL = "intervention_referrals"

# The six register tables. Each is named after the type of event it holds.
EVENT_TYPES = (
    APPLICATION,
    CANCELLATION,
    CATEGORY_CHANGE,
    CONVOCATION,
    INTERVENTION,
    INTERVIEW,
)
EXIT_TYPES = (CANCELLATION, INTERVIEW)

# Referrals ship with the export files but are not part of the register; event logs include them only on request.
EVENT_SOURCES = {
    APPLICATION: EventSource("candidatura_data", "dcategoria"),
    CANCELLATION: EventSource("anulacao_data", "dmotivo_anulacao"),
    CATEGORY_CHANGE: EventSource(
        "mo_data_movimento", "dcategoria_anterior", "dcategoria"
    ),
    CONVOCATION: EventSource(
        "convocatoria_em", "dtipo_convocatoria", "dresultado_convocatoria"
    ),
    INTERVENTION: EventSource(
        "intervencao_data", "intervencao_codigo_d", "dresultado_intervencao"
    ),
    INTERVIEW: EventSource("apresentacao_data", "oferta_nr", "dresultado_apresentacao"),
    REFERRAL: EventSource(
        "intervencao_data", "intervencao_codigo_d", "dresultado_intervencao"
    ),
}

# Sentinel spell ID for events with no preceding registration.
NO_SPELL = -1

# Result and subtype values: hired after an interview, attended a convocation, convocation about a job offer.
PLACED = "ADMITIDO / COLOCADO"
ATTENDED = "APRESENTADO"
JOB_OFFER = "OFERTA"

# Keywords matched within a subtype: hired by an external employer, long modular training.
EXTERNAL_EMPLOYER_KEYWORD = "OUTREM"
MODULAR_TRAINING_KEYWORD = "MODULAR"

# Categories of employed registrants, and the prefix shared by the unemployed categories.
EMPLOYED_CATEGORIES = ("EMPREGADO", "EMPREGADO A TEMPO PARCIAL")
UNEMPLOYED_PREFIX = "DES"

# The candidatura_rinsc value that marks a person's first registration.
FIRST_REGISTRATION = "N"

# Cancellation reasons that mean a job was found.
JOB_FOUND_REASONS = (
    "COLOCAÇÃO POR MEIOS PRÓPRIOS, POR CONTA DE OUTREM",
    "COLOCAÇÃO POR MEIOS PRÓPRIOS, POR CONTA PRÓPRIA",
    "COLOCAÇÃO - CANDIDATURA EXTERNA",
    "COLOCAÇÃO - CANDIDATURA INTERNA",
)
