"""A small synthetic market dataset covering nulls, duplicates, ties, malformed values and text edge cases.

The data is skewed: one plant has a third of the rows. Numbers are multiples of 0.25 and each plant
bids one price per day, so sums and ties are exact in floating point. The dates span a daylight
saving time transition, a leap day and the cutoffs at which the merge queries split their feeds.
"""

import json
import random
from datetime import date, datetime, timedelta

from gridspark.sources.replies import FIELD_MAPPINGS
from tests.support import workbook

_DATE_RANGES = (
    (date(2023, 12, 30), 4),
    (date(2024, 2, 27), 19),
    (date(2024, 8, 17), 25),
)
DATES = [
    start + timedelta(offset)
    for start, num_days in _DATE_RANGES
    for offset in range(num_days)
]

INVALID_NUMBERS = (
    None,
    "",
    "n/a",
    "1,5",
    "NaN",
    "1d",
    "Infinity",
    "1e999",
    "0x1p3",
    "-",
    "1 5",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-30",
    "2024-09-01 24:00:00",
    "2024-9-1",
    " 2024-09-01",
    "2024-09-01T00:00:00Z",
)
BODIES_WITHOUT_RECORDS = (
    None,
    "",
    " \n",
    "[]",
    "{}",
    '[{"Valor": 1}',
    "[{}] x",
    "[{}, null]",
    "[1]",
    "<html>",
)

PLANT_MASTER_ROWS = [
    ("BIG", "Peñón Alto 1", "Hidraulica", "1990-01-01"),
    ("BIG", "PEÑÓN BAJO 2", "Termica", None),
    ("7E120", "\tPeñón Bajo G3\N{NO-BREAK SPACE}", "Solar", "2024-08-25T00:00:00"),
    ("00731", "NORTE CC2", "Termica", "31/02/2024"),
    ("NA", "Sur Ⅱ", "Eolica", "2024-03-01"),
    ("TWIN1", "GEMELA 1", "Solar", None),
    ("TWIN2", "GEMELA 1", "Solar", None),
    ("ALIAS", "VIEJA 4", "SOLAR", None),
    ("TYPO", "GEMELO", "Biomasa", None),
    ("FORCED", "NORTE CC 1", "Termica", None),
    ("NONAME", None, "Solar", None),
    ("NONAME", "SUR II", "Solar", None),
    ("NOTYPE", "NORTE CC", None, None),
    ("ORPHAN", "HUERFANA", "Eolica", None),
    ("BLANK", " ", "", ""),
    (None, "SIN CODIGO", "Solar", None),
    (None, "GEMELA", "Solar", None),
]
REGISTRY_ROWS = [
    ("PENON ALTO", 'RIOS, "AGUAS" Y CIA. ', "En servicio", "NORTE", "UNO"),
    ("Peñón Alto 2", "OTRA", None, None, None),
    ("PEÑÓN BAJO", "DOS\nLINEAS", "En ensayo", None, "DOS"),
    ("NORTE CC", "Árbol", "En servicio", "NORTE", None),
    ("SUR II", "Zeta", None, "SUR", None),
    ("GEMELA", "zeta", "En servicio", "SUR", "TRES"),
    ("GEMELA 1 ", "PADDED", "En servicio", "SUR", "TRES"),
    ("GEMELAS", "Zeta", None, None, None),
    ("NUEVA", "SIN OPERADOR", "En servicio", "ESTE", None),
    ("NUEVISIMA", "CHAINED", None, None, None),
    ("HUERFANA", None, "En ensayo", "OESTE", None),
    ("HUERFANA", "TARDE", None, None, None),
    ("HUERFANA 2", "MAS TARDE", None, None, None),
    (None, "ANONIMA", "En servicio", "NINGUNO", None),
    (None, "SEGUNDA", None, None, None),
]
PLANT_CODES = [
    *dict.fromkeys(code for code, *_ in PLANT_MASTER_ROWS),
    "big",
    "BIG ",
    "UNKNOWN",
    "STRAY",
]

FILTERS = [
    ("spot",),
    (
        "spot",
        date(2024, 2, 29),
        date(2024, 4, 1),
        ["ignored"],
        ["ignored"],
        ["ignored"],
        True,
    ),
    ("spot", date(2024, 9, 5), date(2024, 8, 15)),
    ("spot", date(2030, 1, 1)),
    ("spot", date(1, 1, 1), date(9999, 12, 31)),
    ("offer", None, None, [], [], [], True),
    ("offer", None, date(2024, 3, 15)),
    (
        "offer",
        date(2023, 12, 31),
        date(2024, 8, 31),
        ["zeta", None, "zeta", "Árbol"],
        None,
        None,
        True,
    ),
    ("offer", date(2024, 1, 1), None, [None]),
    ("offer", date(2024, 5, 1), date(2024, 5, 31)),
    ("generation",),
    (
        "generation",
        date(2024, 3, 10),
        date(2024, 3, 10),
        None,
        ["Solar", "SOLAR"],
        ["GEMELA 1", "VIEJA 4"],
        True,
    ),
    ("generation", None, None, ["SIN OPERADOR", "ANONIMA"]),
    ("Spot", date(2024, 1, 1), date(2024, 12, 31)),
    ("weather",),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def fuzz_number(value: float) -> str | None:
        if rng.random() < 0.08:
            return rng.choice(INVALID_NUMBERS)
        return rng.choice(("{}", "{}", " {}\t", "{:+}", "{:e}")).format(value)

    def fuzz_timestamp(day: date, hour: int | None = None) -> str | None:
        if rng.random() < 0.03:
            return rng.choice(INVALID_TIMESTAMPS)
        if hour is None and rng.random() < 0.8:
            return day.isoformat()
        return (
            f"{day}{rng.choice('T ')}{hour or 0:02d}:{rng.choice(('00:00', '59:59'))}"
        )

    def generate_received_at(day: date) -> datetime:
        return datetime(day.year, day.month, day.day) + timedelta(
            rng.choice((0, 1, 1.5, 2, 7, 30, 200))
        )

    def add_duplicates_and_shuffle(rows: list) -> list:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), k=len(rows) + len(rows) // 10
        )

    def add_ids_and_shuffle(rows: list, first_id: int = 0) -> list:
        return rng.sample(
            [(first_id + 3 * i, *row) for i, row in enumerate(rows)], k=len(rows)
        )

    offers, generation = [], []
    for code in PLANT_CODES:
        for day in rng.sample(DATES, len(DATES) - 6):
            price = (
                300.5
                if code in ("TWIN1", "TWIN2")
                else rng.choice((0, 9000, *(380 + n / 2 for n in range(30))))
            )
            for _ in range(rng.randint(1, 2) * (8 if code == "BIG" else 1)):
                offers.append(
                    (
                        code,
                        fuzz_timestamp(day, rng.randrange(24)),
                        fuzz_number(price),
                        generate_received_at(day),
                    )
                )
                energy = (
                    fuzz_number(rng.choice((0, 0, -1.25, 10, 20.5, 250)))
                    for _ in range(3)
                )
                generation.append(
                    (code, fuzz_timestamp(day), *energy, generate_received_at(day))
                )

    versions = ("TX1", "TX1", "TX2", "TX3", "TXF", "TXR", "TXR", "txr", None)
    spot = [
        (
            series,
            fuzz_timestamp(day, hour),
            rng.choice(versions),
            fuzz_number(rng.randrange(1520, 1800, 10) / 4),
            generate_received_at(day),
        )
        for series in ("PB_Nal", "PB_NAL", None)
        for day in (DATES if series == "PB_Nal" else DATES[-3:])
        for hour in range(24)
        for _ in range(rng.choice((0, 1, 2, 2, 3, 3, 4)))
    ]
    for day, price_step in zip(DATES[-4:], (100, 200, -50, 0)):
        spot += [
            (
                "WHOLE",
                f"{day} {hour:02d}:00:00",
                "TX1",
                str(price_step * hour),
                generate_received_at(day),
            )
            for hour in range(24)
        ]
    sheets = [
        (file_name, row_number, fuzz_timestamp(rng.choice(DATES) - timedelta(2)))
        + tuple(fuzz_number(rng.choice((400, 405))) for _ in range(24))
        for file_name in ("a.xlsx", "B.xlsx", "á.xlsx")
        for row_number in range(8, 16)
    ]

    def generate_response_body(dataset: str) -> str | None:
        if rng.random() < 0.3:
            return rng.choice(BODIES_WITHOUT_RECORDS)
        source_rows = {
            "spot": spot,
            "offer": [(time, code, value) for code, time, value, _ in offers[:40]],
            "generation": [(time, code, *rest[:3]) for code, time, *rest in generation]
            + [("2024-10-01", "NA", 5)] * 50,
            "plants": [
                *PLANT_MASTER_ROWS,
                ("UNKNOWN", " Sur Ⅱ ", "Solar", "2020-01-01"),
                ("NA", "GEMELA", None, None),
            ],
        }[dataset]
        records = [
            {**dict(zip(FIELD_MAPPINGS[dataset], row)), "Extra": [{}]}
            for row in rng.choices(source_rows, k=8)
        ]
        return json.dumps([*records, {}], ensure_ascii=rng.random() < 0.5)

    responses = []
    for request_id in range(70):
        dataset, start = rng.choice(list(FIELD_MAPPINGS)), rng.choice(
            (None, *(day.replace(day=1) for day in DATES))
        )
        for attempt in range(1, rng.randint(2, 4)):
            dataset = rng.choice((*[dataset] * 20, "spot"))
            status = rng.choice((200, 200, 200, 200, 304, 400, 503, None))
            responses.append(
                (
                    request_id,
                    dataset,
                    start,
                    start and start + timedelta(9),
                    attempt,
                    status,
                    generate_response_body(dataset),
                )
            )

    prices = {
        1: ["Precio"],
        3: ["Fecha", *range(24)],
        4: [DATES[0], *range(100, 124)],
        6: ["Total"],
    }
    files = {
        "precio_bolsa_1.xlsx": workbook(prices),
        "precio_bolsa_2.xlsx": b"<html>",
        "maestro_plantas_1.xlsx": workbook(
            dict(enumerate([list(FIELD_MAPPINGS["plants"]), *PLANT_MASTER_ROWS], 1))
        ),
        "maestro_plantas_1.csv": b"CodigoPlanta,NombreUnidad,TipoGeneracion,FPO\nNA,,,\n",
        "registro_1.xlsx": workbook(
            dict(
                enumerate(
                    [
                        ["Nombre", "Operador", "Estado", "Departamento", "Municipio"],
                        *REGISTRY_ROWS,
                    ],
                    1,
                )
            ),
            True,
        ),
    }
    return {
        "offer_feed": add_duplicates_and_shuffle(offers),
        "generation_feed": add_duplicates_and_shuffle(generation),
        "spot_feed": add_ids_and_shuffle(
            add_duplicates_and_shuffle(spot), first_id=-500
        ),
        "spot_sheets": sheets,
        "plant_master": add_ids_and_shuffle(PLANT_MASTER_ROWS),
        "plant_registry": add_ids_and_shuffle(REGISTRY_ROWS),
        "name_aliases": [
            ("VIEJA", "NUEVA"),
            ("NUEVA", "NUEVISIMA"),
            ("GEMELA", "GEMELA"),
            ("NADIE", "NORTE CC"),
        ],
        "operator_overrides": [
            ("FORCED", "Zeta"),
            ("STRAY", "Árbol"),
            ("NA", "Zeta"),
            ("ABSENT", "Zeta"),
        ],
        "feed_replies": add_ids_and_shuffle(rng.sample(responses, len(responses))),
        "landed_files": list(files.items()),
        "report_filters": add_ids_and_shuffle(FILTERS),
    }
