"""Market constants and default report lookback periods."""

# The series of the spot feed that holds the national price.
NATIONAL_SERIES = "PB_Nal"

# Settlement versions, ordered from first publication to final revision.
VERSION_ORDER = ("TX1", "TX2", "TX3", "TXF", "TXR")

# Placeholder used in the generation table for plants with no operator.
NO_OPERATOR = "SIN OPERADOR"

# Manually maintained matching rules, used when no rule tables are provided. Aliases map a name key
# to the key to look up instead; overrides map a plant code to its operator.
NAME_ALIASES = {"TERMOSIERRA": "TERMOSIERRA CC"}
OPERATOR_OVERRIDES = {"TSR1": "EMPRESAS PUBLICAS DE MEDELLIN E.S.P."}

# The four main technologies, in the stacking order of the generation mix reports.
MAIN_TYPES = ("Solar", "Eolica", "Hidraulica", "Termica")

# Lookback windows include both endpoints, so a 30-day lookback covers 31 dates.
SPOT_LOOKBACK_DAYS = 30
OFFER_LOOKBACK_DAYS = 180

RANKING_LENGTH = 10

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))
PLANT_DAY = ("date", "plant_code")
GENERATION_MEASURES = ("gen_actual", "gen_scheduled", "gen_redispatch")
