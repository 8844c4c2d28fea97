"""Column names and schemas of the warehouse tables.

The stored names are partly Spanish: viaje (trip), fecha (date), anio (year), mes (month), dia (day),
dia_semana (day of week), es_finde (is weekend), periodo (month label), filas (rows), estado (status).
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MEASURE_TYPE = DecimalType(8, 2)


def schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(struct: StructType) -> dict[str, DataType]:
    """Map each column name in a schema to its data type."""
    return {field.name: field.dataType for field in struct}


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FILE_MONTH_COLUMNS = ("_anio", "_mes")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Charges that may be added to the base fare. A missing charge counts as zero.
CHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
MEASURE_COLUMNS = ("trip_distance", "fare_amount", *CHARGE_COLUMNS, "total_amount")

TRIP = schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=TEXT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
RAW = schema(**get_column_types(TRIP), _anio=INT, _mes=INT)
DELIVERY = schema(delivered_at=TIMESTAMP_NTZ, **get_column_types(RAW))
LOAD_LOG = schema(
    id=BIGINT, ejecutado_en=TIMESTAMP_NTZ, anio=INT, mes=INT, filas=BIGINT, estado=TEXT
)
ZONE_LOOKUP = schema(locationid=BIGINT, borough=TEXT, zone=TEXT, service_zone=TEXT)

DIM_VENDOR = schema(vendor_id=INT, vendor_nombre=TEXT)
DIM_PAYMENT_TYPE = schema(payment_id=INT, payment_nombre=TEXT)
DIM_RATECODE = schema(ratecode_id=INT, ratecode_descripcion=TEXT)
DIM_LOCATION = schema(location_id=BIGINT, borough=TEXT, zone=TEXT)
DIM_FECHA = schema(
    fecha_id=INT,
    fecha=DATE,
    anio=INT,
    mes=INT,
    dia=INT,
    dia_semana=INT,
    es_finde=BOOLEAN,
)
FACT = schema(
    viaje_id=BIGINT,
    fecha_id=INT,
    vendor_id=INT,
    pickup_location_id=BIGINT,
    dropoff_location_id=BIGINT,
    payment_id=INT,
    ratecode_id=INT,
    passenger_count=INT,
    **dict.fromkeys(MEASURE_COLUMNS, MEASURE_TYPE),
    duracion_minutos=MEASURE_TYPE,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
)

# The stored fact table also has a partition column, the pickup month.
CLEAN_LAYER = {
    "fact_viajes": schema(**get_column_types(FACT), periodo=TEXT),
    "dim_vendor": DIM_VENDOR,
    "dim_payment_type": DIM_PAYMENT_TYPE,
    "dim_ratecode": DIM_RATECODE,
    "dim_location": DIM_LOCATION,
    "dim_fecha": DIM_FECHA,
}

PASSENGER = schema(
    PassengerId=BIGINT,
    Survived=INT,
    Pclass=INT,
    Name=TEXT,
    Sex=TEXT,
    Age=DOUBLE,
    SibSp=INT,
    Parch=INT,
    Ticket=TEXT,
    Fare=DOUBLE,
    Cabin=TEXT,
    Embarked=TEXT,
)
# The numeric passenger columns that the CSV job selects by default.
PASSENGER_NUMERIC_COLUMNS = ("Age", "Fare", "Parch", "Pclass", "SibSp", "Survived")
