"""The species that the study assesses."""

HUMMINGBIRD = "Calypte anna"
HAWK = "Parabuteo unicinctus"
JAY = "Aphelocoma wollweberi"
CUCKOO = "Coccyzus americanus"

# Scientific and common names of the target species.
COMMON_NAMES = {
    HUMMINGBIRD: "Anna's Hummingbird",
    HAWK: "Harris's Hawk",
    JAY: "Mexican Jay",
    CUCKOO: "Yellow-billed Cuckoo",
}
TARGET_SPECIES = tuple(COMMON_NAMES)

# The cuckoo's published locations are obscured, so it is modelled on 5 km cells instead of pixels.
PIXEL_SPECIES = (HUMMINGBIRD, HAWK, JAY)


def plain_name(scientific_name: str) -> str:
    """Convert a scientific name to snake_case for use in paths and column names."""
    return scientific_name.lower().replace(" ", "_")
