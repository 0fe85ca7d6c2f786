"""Small input tables covering edge cases. All data is synthetic, and any corruption is deliberate."""

from datetime import UTC, datetime, timedelta
from random import Random

from tests.plain_chemistry import read_smiles, write_molfile

HEADER_LINE = "STRUC_ID\tH1\tH2\tH3\tH4\tH5\tFRAGMENT_H4\tFRAGMENT_SMILES"

VALID_SMILES = r"""
    C [H][H] CCO OCC C(O)C CCN CC=O CC[O-] [13CH3]CO CCO.Cl Cl.OCC.Cl CCO.CCN [Na+].[Cl-] C1.C1 [Fe+3].[Cl-].[Cl-].[Cl-]
    c1ccccc1 C1=CC=CC=C1 C1:C:C:C:C:C:1 C1=C=CC=CC1 C1CCCCC1 [13cH]1ccccc1 [c-]1ccccc1 c1ccncc1 n1ccccc1 Cc1ccccc1
    c1ccccc1c1ccccc1 c1ccccc1-c1ccccc1 c1ccccc1:c1ccccc1 c1ccccc1.c1ccccc1 c1cc1.c1cc1 c1ccncc1.CCCCCC c1ccccc1.CCCCCC
    C1CCC2CCCCC2C1 C1CCCC1C1CCCC1 C1CC11CC1 C12(CC1)CC2 C%10CC%10 C%01CC1 C0CC0 C=1CCC=1 C1CCC=1 C/1CCC\1 C(C1)C1
    c1ccc2c(c1)-c1ccccc1C2 c1ccc2c(c1)c1ccccc1C2 [se]1cccc1 [as]1ccccc1 [Si]1:c:c:c:c:c:1 Sc1ccccc1 [Sc]C [nH]1cccc1
    C[C@H](N)C(=O)O C[C@@H](N)C(=O)O F/C=C/F F/C=C\F [CH3:7][999U-9] [C+0] C(C.O)N CC(=O)[O-].[Na+] CC(=O)O.[Na+].O.O
    C1CC1CCc1ccncc1.OC(=O)C(F)(F)F n1ccc(CCC2CC2)cc1 C1CC1C(C1CC1)C1CC1 c1ccccc1C(c1ccccc1)(c1ccccc1)c1ccccc1
    C12C3C4C1C5C2C3C45 C12C3C1C1C4C2C3C14 C1C2CC3CC1CC(C2)C3 c1ccc2c(c1)C1c3ccccc3C2c2ccccc12 Cn1c2ccccc2c2ccccc12
""".split() + ["CCO ethanol", 'CCO\t(a"b)', "c1ccncc1 é (x)(X)"]

INVALID_SMILES = r"""
    ( ) C( C) C() (C) C((C)) C)(C C(C))(C C(.C) C. .C C..C C= =C C==C C=(C) C(=)C C.=C C1 C11 C1C1 C12CC12 C1CC2 C=1CC#1
    C(C)1CC1 C%1CC%1 C.1CC1 1CC1 [] [C [c1] [1234C] [Xyz] [x] [C@@@] [C++] [C+10] [CH10] [C:] [HC] * C$C X H Na l r Ca
    C١CC١ CCΟ N/A unknown
""".split() + ["", " ", " CCO", "CCO\n", "CCO\r", "\ufeffCCO"]

EDGE_CASE_IDS = ["", " ", " S1", "s1", "\ufeffS2", "#S3", "S\\4\\", 'S"5', "S\t6"]
EDGE_CASE_IDS += ["STRUC_ID", "STRUC_ID7", "é", "Ａ", "😀", "S'8"]


def _random_timestamp(rng: Random) -> datetime:
    month_start = datetime(2023, rng.choice([1, 2, 4, 12]), 1, tzinfo=UTC)
    return month_start + timedelta(
        microseconds=rng.choice([-1, 0, 1, 59_999_999, 60_000_000])
    )


def corrupt_text(text: str, rng: Random, alphabet: str) -> str:
    """Randomly insert, delete or replace at most one character in the text."""
    pos = rng.randrange(len(text))
    return text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]


def _make_registries(rng: Random) -> dict:
    ids = [f"S{n}" for n in range(70)] + EDGE_CASE_IDS + ["S\n9"]
    samples = [
        (rng.choice(ids), smiles, _random_timestamp(rng))
        for smiles in VALID_SMILES + INVALID_SMILES + [None] * 9
    ]
    samples += [
        (
            sample_id,
            rng.choice(VALID_SMILES),
            rng.choice([None, _random_timestamp(rng)]),
        )
        for sample_id in ids[20:]
    ]
    samples += [
        ("NOTHING", None, None),
        ("SAME", "CCO", None),
        ("SAME", "OCC", None),
        *samples[:9],
    ]

    molfiles = [write_molfile(read_smiles(smiles), rng) for smiles in VALID_SMILES[::2]]
    molfiles += [text.replace("\n", "\r\n") for text in molfiles[-5:]]
    molfiles += [text[:-20] for text in molfiles[:4]] + [None, ""]
    compound_keys = [
        -5,
        0,
        219_999,
        220_000,
        2**62,
        2**62 + 1,
        *rng.sample(range(1, 2_600_000), len(molfiles) - 6),
    ]
    entity_types = ["COMPOUND"] * 9 + ["compound", "COMPOUND ", "ASSAY", None]
    public_ids = [
        (f"P{n}", rng.choice(entity_types), rng.choice([*compound_keys, 77, None]))
        for n in range(70)
    ]
    public_ids += [
        (public_id, "COMPOUND", key)
        for public_id, key in zip(EDGE_CASE_IDS, reversed(compound_keys))
    ]

    listed_ids = [
        *ids[:-1],
        "NOTHING",
        "sample_id",
        "s10 ",
        "\ufeff S11",
        "É",
        "UNKNOWN",
    ]
    file_names = ["hits.txt", "plate 1.txt", "_hidden", "a+b%20:é*.gz"]
    lines = [
        (file_name, 3 * n, rng.choice(listed_ids))
        for file_name in file_names
        for n in range(1, 60)
    ]
    lines += [("hits.txt", 0, "\ufeffS2")]
    compounds = list(zip(compound_keys, molfiles))
    tables = {
        "samples": samples,
        "compound_structures": compounds,
        "public_ids": public_ids,
        "id_list_lines": lines,
    }
    return tables | {
        "submissions": list(enumerate([*VALID_SMILES, *INVALID_SMILES, *molfiles]))
    }


def _make_fragment_sets(rng: Random) -> dict[str, list[str]]:
    common_fragments = ["", " ", "f1", "é", "Ａ", "😀", *(f"F{n}" for n in range(14))]
    ids = (
        [f"S{n}" for n in range(0, 140, 2)]
        + [f"P{n}" for n in range(50)]
        + EDGE_CASE_IDS
    )
    fragment_sets = {
        struc_id: rng.choices(common_fragments, range(1, 21), k=rng.randrange(8))
        for struc_id in ids
    }
    fragment_sets |= {
        f"CHAIN{n:02}": [f"L{n}", f"L{n + 1}", f"L{n + 2}"] for n in range(40)
    }
    fragment_sets |= {
        f"NEST{n:02}": [f"N{depth}" for depth in range(n + 1)] for n in range(11)
    }
    return fragment_sets | {f"COPY{n}": ["F1", "F2", "ONLY"] for n in range(7)}


def _make_fragment_tables(rng: Random) -> dict:
    files = [f"part-{n}.csv" for n in range(6)] + ["part 6%.csv", ".part:7"]
    loaded_rows = []
    for struc_id, fragments in _make_fragment_sets(rng).items():
        for _ in range(rng.choice([1, 1, 2, 4])):
            keys = [
                rng.choice([None, "", *(f"K{n}" for n in range(cardinality))])
                for cardinality in (3, 9, 30, 150, 150)
            ]
            keys = [None] * 5 if rng.random() < 0.1 else keys
            source, file = rng.choice(["A", "A", "a", "B", "", "x/y=é"]), rng.choice(
                files
            )
            for fragment in fragments or [None]:
                smiles = fragment and rng.choice(
                    ["C1CC1", "C1CC1", "C/C=C\\C", " N ", "", None, '"O"']
                )
                loaded_rows += [
                    (
                        struc_id,
                        *keys,
                        fragment,
                        smiles,
                        source,
                        _random_timestamp(rng),
                        file,
                    )
                ] * rng.choice([1, 1, 1, 2])
    for n in range(60):
        loaded_rows.append(
            (
                f"LINK{n // 2:02}",
                *[f"H{(n + 1) // 2}"] * 5,
                None,
                None,
                "C",
                _random_timestamp(rng),
                "x",
            )
        )
    loaded_rows.append(("FAILED", *[None] * 7, "EMPTY", _random_timestamp(rng), "x"))

    lines_by_file = {file: [HEADER_LINE] * (file != files[1]) for file in files}
    for row in rng.sample(loaded_rows[:-61], 250):
        lines_by_file[row[-1]].append("\t".join(value or "" for value in row[:8]))
    lines_by_file[files[0]] += ["", "\t\t", "A\t1\t2", "B\t1\t2\t3\t4\t5\tk\t"]
    lines_by_file[files[0]] += ["\t1\t\t3\t4\t5\tk\tC\textra", HEADER_LINE.lower()]
    lines_by_file[files[1]] = [
        "\ufeff" + HEADER_LINE,
        *lines_by_file[files[1]],
        HEADER_LINE,
        *["NEW\t1\t2\t3\t4\t5"] * 2,
    ]
    lines_by_file["headers.csv"] = [HEADER_LINE] * 2
    lines_by_file["clean.csv"] = [
        HEADER_LINE,
        "S2",
        "LINK00\tH0\tH0\tH0\tH0\tH0",
        "LINK00\tH1\tH1\tH1\tH1\tH1",
        "FAILED",
    ]
    lines_by_file["long.csv"] = [
        f"LONG{n % 900}" if n % 100 else HEADER_LINE for n in range(1210)
    ] + ["cut\there", "AFTER"]
    lines = [
        (file, 10 + 2 * n, text)
        for file, file_lines in lines_by_file.items()
        for n, text in enumerate(file_lines)
    ]

    sources = ["A", "a", "B", ""]
    candidate_files = [*lines_by_file, "gone.csv"]
    requests = [
        (100 - n, n % 7, rng.choice(sources), rng.choice(candidate_files))
        for n in range(30)
    ]
    aborted_run_files = ["clean.csv", "clean.csv", "long.csv", "gone.csv", "clean.csv"]
    requests += [(n, 50, "A", file) for n, file in enumerate(aborted_run_files)]
    return {
        "loaded_fragments": loaded_rows,
        "result_lines": rng.sample(lines, len(lines)),
        "load_requests": requests,
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    tables = _make_registries(rng) | _make_fragment_tables(rng)
    searches = [
        ["F13"],
        ["F13", "F12", "F12"],
        ["F12", "unknown"],
        [None],
        ["", None],
        ["f13"],
        ["F1", "F2", "ONLY"],
    ]
    ids = sorted({row[0] for row in tables["loaded_fragments"]}) + ["NEVER"]
    labels = [
        (rng.choice(ids), 1 + n % 2, rng.choice([0, 0, 0, 1, 2, None]))
        for n in range(500)
    ]
    texts = [
        None,
        "",
        " !\n?",
        "One two",
        "a b c d e\r\nA, b; C d_e\n\nb a c d e f",
        "Größe  ٣ x 漢字 ½ 😀 Ａ é\n",
    ]
    return tables | {
        "fragment_searches": [
            (search_id, fragment)
            for search_id, fragments in enumerate(searches)
            for fragment in fragments
        ],
        "assay_labels": labels
        + [(struc_id, 3, 0) for struc_id in ids]
        + [("NEVER", 4, 1), ("S2", 5, None)],
        "documents": list(enumerate(texts, -1)),
    }
