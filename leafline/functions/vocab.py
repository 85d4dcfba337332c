"""Fixed vocabularies and limits shared by the jobs.

These values define the domain and must stay exactly as written: the order of
the health classes is the order of the camera model's outputs, and the crop
list is the default content of a farm's state document.
"""

from __future__ import annotations

# Leaf-health classes in the classifier's output order (position = class id).
HEALTH_CLASSES: tuple[str, ...] = (
    "Healthy",
    "Water Stress",
    "Nitrogen Deficiency",
    "Phosphorus Deficiency",
    "Potassium Deficiency",
    "Temperature Stress",
    "pH Imbalance",
)

# Folder names of the labeled archive: class names with '_' for spaces.
HEALTH_FOLDERS: tuple[str, ...] = tuple(c.replace(" ", "_") for c in HEALTH_CLASSES)

# The 22 crops a farm may grow, in the order of a new farm document.
CROPS: tuple[str, ...] = (
    "rice", "maize", "chickpea", "kidneybeans", "pigeonpeas", "mothbeans",
    "mungbean", "blackgram", "lentil", "pomegranate", "banana", "mango",
    "grapes", "watermelon", "muskmelon", "apple", "orange", "papaya",
    "coconut", "cotton", "jute", "coffee",
)

DEFAULT_SELECTED_CROP = "rice"

# Growing set-point limits (closed ranges) for the six controlled variables.
SETPOINT_LIMITS: dict[str, tuple[float, float]] = {
    "temperature": (18.0, 35.0),
    "humidity": (40.0, 90.0),
    "ph": (5.5, 7.5),
    "N": (20.0, 180.0),
    "P": (10.0, 120.0),
    "K": (20.0, 180.0),
}

# The twelve numeric fields of a tray sensor packet, in payload order.
SENSOR_FIELDS: tuple[str, ...] = (
    "temperature", "humidity", "N", "P", "K", "ph", "moisture", "soil_temp",
    "conductivity", "lux", "air_quality", "water_level",
)

# Physically valid ranges of sensor values (bounds included); None = open end.
# Values outside are device faults and are replaced by null on ingest.
SENSOR_VALID_RANGES: dict[str, tuple[float | None, float | None]] = {
    "lux": (1.0, 65535.0),
    "ph": (0.0, 14.0),
    "humidity": (0.0, 100.0),
    "moisture": (0.0, 100.0),
    "water_level": (0.0, 100.0),
    "N": (0.0, None),
    "P": (0.0, None),
    "K": (0.0, None),
}

# Crop-table column roles.
CROP_NUMERICS: tuple[str, ...] = ("N", "P", "K", "temperature", "humidity", "ph", "rainfall")
CROP_CATEGORICALS: tuple[str, ...] = ("soil_type", "water_source_type", "growth_stage")
CROP_LABEL = "label"

# Image normalization constants (RGB order) of ImageNet-pretrained encoders.
IMAGENET_MEAN: tuple[float, float, float] = (0.485, 0.456, 0.406)
IMAGENET_STD: tuple[float, float, float] = (0.229, 0.224, 0.225)

# Fixed grow-light colour correction gains (red, green, blue).
GROW_LIGHT_GAINS: tuple[float, float, float] = (1.45, 0.35, 1.30)

# HSV boxes (H in 0-179, S and V in 0-255, bounds included) that mark leaf pixels.
LEAF_HSV_BOXES: tuple[tuple[tuple[int, int, int], tuple[int, int, int]], ...] = (
    ((30, 30, 30), (90, 255, 255)),
    ((20, 40, 40), (35, 255, 255)),
    ((155, 30, 50), (180, 255, 255)),
)
