"""Bridge-inventory presets: column names, types, fill lists, rules and search grids.

Operators take these as arguments; this module only supplies the defaults that
the bridge study uses.
"""

from __future__ import annotations

# The four bookkeeping columns that precede the inventory columns in the feed.
FEED_META_COLUMNS = ("record_id", "batch_id", "received_at", "inspected_at")

# The 41 inventory columns under their analysis names, in feed order.
INVENTORY_COLUMNS = (
    "State_Code",
    "State_Name",
    "Structure_Number",
    "Owner_Agency",
    "County_Code",
    "County_Name",
    "Year_Built",
    "Average_Daily_Traffic",
    "Main_Span_Material",
    "Main_Span_Design",
    "Structure_Length_ft",
    "Features_Intersected",
    "Facility_Carried_By_Structure",
    "Bridge_Condition",
    "Bridge_Age_yr",
    "Deck_Area_sq_ft",
    "Location",
    "Latitude",
    "Longitude",
    "Substructure_Condition_Rating",
    "Superstructure_Condition_Rating",
    "Average_Daily_Truck_Traffic_Percent",
    "Future_Average_Daily_Traffic",
    "Year_of_Future_Average_Daily_Traffic",
    "Total_Project_Cost",
    "Bridge_Improvement_Cost",
    "Roadway_Improvement_Cost",
    "Year_of_Improvement_Cost_Estimate",
    "Computed_Average_Daily_Truck_Traffic_Volume",
    "Average_Relative_Humidity",
    "Average_Temperature",
    "Maximum_Temperature",
    "Mean_Wind_Speed",
    "Minimum_Temperature",
    "Number_of_Freeze_Thaw_Cycles",
    "Number_of_Snowfall_Days",
    "Number_of_Days_with_Measurable_Precipitation",
    "Number_of_Days_with_Temperature_Below_0C",
    "Prevailing_Wind_Direction",
    "Time_of_Wetness",
    "Total_Precipitation",
)

# Headers of the national inventory CSV export, in the same order as INVENTORY_COLUMNS.
# The "?" in "0?C" is part of the published header.
CSV_HEADERS = (
    "1 - State Code",
    "1 - State Name",
    "8 - Structure Number",
    "22 - Owner Agency",
    "3 - County Code",
    "3 - County Name",
    "27 - Year Built",
    "29 - Average Daily Traffic",
    "43A - Main Span Material",
    "43B - Main Span Design",
    "49 - Structure Length (ft.)",
    "6A - Features Intersected",
    "7 - Facility Carried By Structure",
    "CAT10 - Bridge Condition",
    "Bridge Age (yr)",
    "CAT29 - Deck Area (sq. ft.)",
    "9 - Location",
    "16 - Latitude (decimal)",
    "17 - Longitude (decimal)",
    "60 - Substructure Condition Rating",
    "59 - Superstructure Condition Rating",
    "109 - Average Daily Truck Traffic (Percent ADT)",
    "114 - Future Average Daily Traffic",
    "115 - Year of Future Average Daily Traffic",
    "96 - Total Project Cost",
    "94 - Bridge Improvement Cost",
    "95 - Roadway Improvement Cost",
    "97 - Year of Improvement Cost Estimate",
    "Computed - Average Daily Truck Traffic (Volume)",
    "Average Relative Humidity",
    "Average Temperature",
    "Maximum Temperature",
    "Mean Wind Speed",
    "Minimum Temperature",
    "Number of Freeze-Thaw Cycles",
    "Number of Snowfall Days",
    "Number of Days with Measurable Precipitation",
    "Number of Days with Temperature Below 0?C",
    "Prevailing Wind Direction",
    "Time of Wetness",
    "Total Precipitation",
)

CSV_RENAMES = dict(zip(CSV_HEADERS, INVENTORY_COLUMNS))

# Inventory columns typed as 32-bit integers; the rest of the numbers are doubles.
INT_COLUMNS = (
    "State_Code",
    "Year_Built",
    "Average_Daily_Traffic",
    "Bridge_Age_yr",
    "Future_Average_Daily_Traffic",
    "Year_of_Future_Average_Daily_Traffic",
    "Number_of_Freeze_Thaw_Cycles",
    "Number_of_Snowfall_Days",
    "Number_of_Days_with_Measurable_Precipitation",
    "Number_of_Days_with_Temperature_Below_0C",
)

DOUBLE_COLUMNS = (
    "Structure_Length_ft",
    "Deck_Area_sq_ft",
    "Latitude",
    "Longitude",
    "Average_Daily_Truck_Traffic_Percent",
    "Total_Project_Cost",
    "Bridge_Improvement_Cost",
    "Roadway_Improvement_Cost",
    "Average_Relative_Humidity",
    "Average_Temperature",
    "Maximum_Temperature",
    "Mean_Wind_Speed",
    "Minimum_Temperature",
    "Total_Precipitation",
)

INVENTORY_TYPES = {
    c: ("int" if c in INT_COLUMNS else "double" if c in DOUBLE_COLUMNS else "string")
    for c in INVENTORY_COLUMNS
}

# A structure is identified by its jurisdiction and its structure number.
STRUCTURE_KEY = ("State_Code", "Structure_Number")

CONDITION = "Bridge_Condition"
CONDITION_CLASSES = ("Good", "Fair", "Poor")
# Ordinal condition code: Poor < Fair < Good.
CONDITION_ORDER = ("Poor", "Fair", "Good")

# Columns filled with an approximate median (10% rank error), as doubles.
MEDIAN_FILL_COLUMNS = (
    "Total_Project_Cost",
    "Bridge_Improvement_Cost",
    "Year_of_Improvement_Cost_Estimate",
)
MEDIAN_REL_ERROR = 0.1

# Columns filled with the mean of their finite values, as doubles.
MEAN_FILL_COLUMNS = (
    "Average_Daily_Truck_Traffic_Percent",
    "Future_Average_Daily_Traffic",
    "Year_of_Future_Average_Daily_Traffic",
    "Computed_Average_Daily_Truck_Traffic_Volume",
    "Average_Relative_Humidity",
    "Average_Temperature",
    "Maximum_Temperature",
    "Mean_Wind_Speed",
    "Minimum_Temperature",
    "Number_of_Days_with_Measurable_Precipitation",
    "Number_of_Days_with_Temperature_Below_0C",
    "Total_Precipitation",
)

# Columns filled with their most frequent value.
MODE_FILL_COLUMNS = ("Bridge_Condition", "Prevailing_Wind_Direction", "Time_of_Wetness")

# Columns more than this share missing (0-100) are dropped from the analysis table.
SPARSE_COLUMN_PCT = 30.0

# Coordinates stay unrounded so rounding cannot move a structure across the coast line.
UNROUNDED_COLUMNS = ("Latitude", "Longitude")
ROUND_SCALE = 2

# Longitude east of this line counts as coastal.
COAST_LONGITUDE = -78.0
LOCATION_TYPE = "Location_Type"

# The four model features, in the order used by scaling, PCA and the classifiers.
MODEL_FEATURES = (
    "Bridge_Age_yr",
    "Average_Daily_Traffic",
    "Average_Temperature",
    "Total_Precipitation",
)
# The raw clustering vector puts traffic first.
RAW_CLUSTER_FEATURES = (
    "Average_Daily_Traffic",
    "Bridge_Age_yr",
    "Average_Temperature",
    "Total_Precipitation",
)
# Short output names of the features.
FEATURE_ALIASES = {
    "Average_Daily_Traffic": "traffic",
    "Bridge_Age_yr": "age",
    "Average_Temperature": "temperature",
    "Total_Precipitation": "precipitation",
}

# Feature values above this limit are treated as sentinels before model training.
EXTREME_LIMIT = 1e6

# Traffic bands (vehicles per day): below 1,200, below 15,000, below 120,000, above.
TRAFFIC_BAND_CUTS = (1200.0, 15000.0, 120000.0)

RISK_HIGH = "High Risk - Immediate Maintenance"
RISK_MODERATE = "Moderate Risk - Regular Maintenance"
RISK_LOW = "Low Risk - Low Maintenance"
RISK_UNKNOWN = "Unknown Risk"

# Maintenance-risk rules, first match wins. Each bound is (low, high, inclusive).
# Keys: age, traffic, precip, temp.
RISK_RULES = (
    ({"age": (50, None, False), "traffic": (1000, None, False), "precip": (1000, None, False)}, RISK_HIGH),
    ({"age": (20, 50, True), "traffic": (500, 1000, True), "precip": (None, 1000, True)}, RISK_MODERATE),
    ({"age": (None, 20, False), "traffic": (None, 500, False), "precip": (None, 500, False)}, RISK_LOW),
    (
        {
            "age": (None, 20, False),
            "traffic": (None, 500, False),
            "precip": (1000, None, False),
            "temp": (25, None, False),
        },
        RISK_HIGH,
    ),
)
RISK_INPUTS = {
    "age": "Bridge_Age_yr",
    "traffic": "Average_Daily_Traffic",
    "precip": "Total_Precipitation",
    "temp": "Average_Temperature",
}

SEED = 42
TEST_FRACTION = 0.2

# Search grids of the condition-model tuning jobs.
FOREST_GRID = {
    "n_estimators": (100, 200, 300),
    "max_depth": (10, 20, 30, None),
    "class_weight": ("balanced", None),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
}
BOOSTING_GRID = {
    "n_estimators": (100, 200, 300),
    "learning_rate": (0.01, 0.1, 0.3),
    "max_depth": (3, 5, 7),
    "scale_pos_weight": (1, 2, 5),
    "subsample": (0.8, 0.9, 1.0),
    "colsample_bytree": (0.8, 1.0),
}
MLP_GRID = {
    "hidden_layers": ("100", "100,100", "150,100"),
    "max_iter": (1000, 2000),
    "alpha": (0.0001, 0.001, 0.01),
    "solver": ("adam", "sgd"),
}
