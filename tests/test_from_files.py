"""End-to-end tests on synthetic input files, checked against hand-calculated results."""

from datetime import date

from limnotrend.plans import from_files
from limnotrend.plans.run import Run
from limnotrend.sources import headers
from limnotrend.sources.csv_output import read_csv_output
from tests.support.compare import to_sorted_tuples
from tests.support.deliveries import make_workbook, write_files, write_tables

YEARS = range(2006, 2016)
METADATA_HEADERS = [
    headers.SAMPLE[name]
    for name in ("station", "sample_date", "sample_year", "sample_month", "max_depth")
]


def make_sheet(first_measure_column, measure_headers, values_by_year):
    padding = [None] * (first_measure_column - 1 - len(METADATA_HEADERS))
    rows = [
        ["Lake", date(year, 7, 1), year, 7, 0.5, *padding, *values]
        for year, values in values_by_year
    ]
    return [[*METADATA_HEADERS, *padding, *measure_headers], *rows]


def test_deduplicates_redelivered_sample_and_includes_unknown_taxon_in_biovolume(
    spark, tmp_path
):
    taxa_sheet = make_sheet(
        29, ["Cyanobacteria (mm3/l)", "Nova (mm3/l)"], [(2015, [1, 2.5])]
    )
    files = {
        "lakes/chemistry/first.xlsx": make_workbook(
            [], make_sheet(26, ["pH"], [(year, [year - 2005]) for year in YEARS])
        ),
        "lakes/chemistry/again.xlsx": make_workbook(
            [], make_sheet(26, ["TOC (mg/l C)", "pH"], [(2015, [4, 10])])
        ),
        "lakes/plankton/taxa.xlsx": make_workbook([], taxa_sheet, []),
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    write_tables(tmp_path / "in", {})
    trends_df = from_files.lake_workbooks_to_tests(spark, input_dir, output_dir)
    assert to_sorted_tuples(
        trends_df.select(
            "variable",
            "n_observations",
            "mean_value",
            "n",
            "status",
            "statistic",
            "slope",
        )
    ) == [
        ("biovolume", 1, 3.5, 0, "screened_out", None, None),
        ("cyanobacteria", 1, 1.0, 0, "screened_out", None, None),
        ("ph", 10, 5.5, 10, "ok", 45, 1.0),
        ("toc", 1, 4.0, 0, "screened_out", None, None),
    ]
    samples_df = from_files.lake_workbooks_to_samples(
        spark, input_dir, output_dir
    ).filter("sample_year = 2015")
    assert to_sorted_tuples(samples_df.select("ph", "toc", "biovolume")) == [
        (10.0, 4.0, 3.5)
    ]


def test_delivered_loads_and_mouth_lists_are_combined_with_stored_tables(
    spark, tmp_path
):
    stored_loads = [
        {"station": "Älv", "load_year": year, "mean_flow": 1.0 * year}
        for year in YEARS[:5]
    ]
    delivered_loads = [
        [None, None, station, year, None, year]
        for station in ("Älv", "New")
        for year in YEARS[5:]
    ]
    files = {
        "rivers/loads/late.xlsx": make_workbook(
            [list("abcdefghijk"), *delivered_loads]
        ),
        "rivers/mouths/list.csv": "StationsID,StnNamn\r\nm1, Älv \r\n".encode("cp1252"),
    }
    tables = {
        "river_loads": stored_loads,
        "station_lists": [{"list_name": "mouth", "station": "Dry", "station_id": "m2"}]
        * 2,
    }
    run = Run(spark, write_files(tmp_path / "in", files), str(tmp_path / "out"))
    status_df = from_files.mouth_deliveries_to_status(
        spark, write_tables(tmp_path / "in", tables), run.output_dir
    )
    assert to_sorted_tuples(
        status_df.select("station", "water_id", "direction", "p_value", "listing")
    ) == [
        ("Dry", "m2", None, None, "no_loads"),
        ("New", None, 1, 0.0275, "unlisted"),
        ("Älv", "m1", 1, 0.0001, "listed"),
    ]
    assert (
        read_csv_output(
            spark, run.delivery_output("river_mouth_load_status").current_path()
        ).count()
        == 2
    )
