"""Mappings from internal column names to the Swedish headers of delivered and published files."""

from limnotrend.sources.schemas import TAXA

# Sample metadata in monitoring workbooks and legacy text exports.
SAMPLE = {
    "site_id": "Plats-id",
    "station_id": "EU id",
    "station": "Stationsnamn",
    "north": "Stationskoordinat N/X",
    "east": "Stationskoordinat E/Y",
    "water_body_id": "MS_CD C3",
    "sample_id": "Prov-id",
    "sample_date": "Provdatum",
    "sample_year": "Provtagningsår",
    "sample_month": "Provtagningsmånad",
    "min_depth": "Min provdjup (m)",
    "max_depth": "Max provdjup (m)",
    "remark": "Provkommentar",
}

# Measures in chemistry workbooks.
CHEMISTRY = {
    "no2_no3_n": "NO2+NO3-N (µg/l N)",
    "nh4_n": "NH4-N (µg/l N)",
    "kjeldahl_n": "Kjeld.-N (µg/l N)",
    "tot_n_tnb": "Tot-N_TNb (µg/l N)",
    "tot_n_ps": "Tot-N_ps (µg/l N)",
    "tot_p": "Tot-P (µg/l P)",
    "po4_p": "PO4-P (µg/l P)",
    "toc": "TOC (mg/l C)",
    "alk_acid": "Alk/Acid (mekv/l)",
    "si": "Si (mg/l)",
    "so4": "SO4_IC (mekv/l)",
    "ph": "pH",
    "abs_420": "Abs_F 420 (/5cm)",
    "tot_n": "Tot-N (µg/l N)",
    "alk": "Alk. (mekv/l)",
    "secchi_scope": "Siktdjup med kikare (m)",
    "secchi_no_scope": "Siktdjup utan kikare (m)",
    "secchi": "Siktdjup (m)",
    "oxygen": "Syrgashalt (mg/l O2)",
    "chlorophyll": "Kfyll (µg/l)",
}

# Measures in plankton workbooks.
PLANKTON = {
    "biovolume": "Biovolym (mm3/l)",
    **{taxon: f"{taxon.capitalize()} (mm3/l)" for taxon in TAXA},
}

# Delivered CSV files.
LAKE_FISH = {
    "station": "NAMN",
    "station_id": "EU_CD",
    "water_body_id": "MS_CD",
    "survey_year": "Anno",
    "north": "S99TM_N",
    "east": "S99TM_E",
    "lat": "WGS84_N",
    "lon": "WGS84_E",
    "npue_total": "NpueBtotal",
    "npue_perch": "NpueBAbb",
    "npue_pike": "NpueBGäd",
    "npue_roach": "NpueBMör",
    "npue_char": "NpueBRöd",
    "lake_species": "Narter",
}
RIVER_FISH = {
    "station": "Vdragnamn",
    "station_id": "EU_CD",
    "water_body_id": "MS_CD",
    "survey_year": "År",
    "north": "Xkoorvdr",
    "east": "Ykoorvdr",
    "salmon_density": "Medeltäthet_Lax100m2",
    "trout_density": "Medeltäthet_Öring100m2",
    "total_density": "Totaltäthet100m2",
    "river_species": "Medelantalfiskarter",
}
MOUTH_LIST = {"station_id": "StationsID", "station": "StnNamn"}

# Published status and series tables.
DELIVERY = {
    "station": "Stationsnamn",
    "water_id": "VattenID",
    "category": "Vattenkategori",
    "variable_id": "VariabelID",
    "direction": "Trendens signifikans",
    "p_value": "p-värde",
    "slope": "Medianförändring per år",
    "year": "Bedömningsår",
    "value": "Årsvärde",
    "standard_error": "Standardfel",
    "trend": "Trendvärde",
    "n": "Antal provtagningstillfällen",
    "regional": "Andel regionala data",
}

# Published station registers.
REGISTER = {
    "station": "Stationsnamn",
    "station_id": "StationsID",
    "water_body_id": "VattenförekomstID",
    "water_type": "Typ",
    "environment": "Vattenmiljö",
    "region_name": "Region",
    "lon": "long",
    "lat": "lat",
}
