"""Business code lists, bands and labels, as they appear in the published tables."""

NATIONAL_CURRENCY = "PEN"
US_DOLLAR = "USD"

# Sex codes and their labels. X denotes a company; the other two denote individuals.
SEX_LABELS = {"M": "MASCULINO", "F": "FEMENINO", "X": "EMPRESA"}
PERSON_SEXES = ("M", "F")

# Employment status codes and their labels.
STATUS_LABELS = {"A": "EMPLEADO FIJO", "C": "EMPLEADO CONTRATADO", "P": "PENSIONISTA"}

# Sales channel codes and their labels.
CHANNEL_LABELS = {"01": "AGENCIAS", "02": "DIGITAL", "03": "TELEMARKETING"}

# Flag value indicating that the customer holds the product.
FLAG_SET = "1"

# Age bands, numbered from 1. Band 1 is "no age", bands 2 to 10 end at these inclusive bounds
# and band 11 is open-ended.
AGE_BOUNDS = (25, 30, 35, 40, 45, 50, 55, 60, 65)
AGE_LABELS = (
    "1. SIN EDAD",
    "2. HASTA 25 AÑOS",
    "3. DE 25 A 30 AÑOS",
    "4. DE 30 A 35 AÑOS",
    "5. DE 35 A 40 AÑOS",
    "6. DE 40 A 45 AÑOS",
    "7. DE 45 A 50 AÑOS",
    "8. DE 50 A 55 AÑOS",
    "9. DE 55 A 60 AÑOS",
    "10. DE 60 A 65 AÑOS",
    "11. MÁS DE 65 AÑOS",
)

# Monthly income bands in soles, structured like the age bands.
INCOME_BOUNDS = (1000, 2500, 3500, 7000, 10000)
INCOME_LABELS = (
    "1. SIN INGRESO",
    "2. HASTA 1000 SOLES",
    "3. DE 1000 A 2500 SOLES",
    "4. DE 2500 A 3500 SOLES",
    "5. DE 3500 A 7000 SOLES",
    "6. DE 7000 A 10000 SOLES",
    "7. DE 10,000 A MÁS",
)

# Generations by inclusive upper age, youngest first. The first label also covers a missing age.
GENERATION_BOUNDS = (11, 27, 43, 59, 78, 96)
GENERATION_LABELS = (
    "0. Desconocida",
    "6. Z",
    "5. Millennial",
    "4. X",
    "3. Baby Boomers",
    "2. Silenciosa",
    "1. G.I.",
)

# RFM segments, from the lowest scores to the highest.
RFM_SEGMENTS = ("1. Bajo", "2. Medio", "3. Alto")
LOW_SEGMENT, MEDIUM_SEGMENT, HIGH_SEGMENT = RFM_SEGMENTS

# Dimension members that the source systems reference but omit from their master data.
PLACEHOLDER_SEGMENTS = (("999999", "SEGMENTO FALTANTE EN EMPRESAS", "EMPRESAS"),)
PLACEHOLDER_DISTRICTS = (
    ("01", "", "", ""),
    ("0810003", "", "", ""),
    ("0811000", "", "", ""),
    ("0810006", "", "", ""),
)
