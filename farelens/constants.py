"""Fixed values of the fare study, gathered in one place.

Every job takes these as default arguments, so a caller can change them.
"""

# The eight analysed ride products, in the order the jobs write them.
PRODUCTS = ("POOL", "X", "XL", "SELECT", "BLACK", "SUV", "ASSIST", "WAV")

# Centre of the post search (latitude, longitude in degrees) and its radius.
SEARCH_CENTRE = (37.773972, -122.431297)
SEARCH_RADIUS_KM = 85.0

# Mean Earth radius used for every great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0088

# The four characters that end each record in the legacy archive files.
RECORD_TERMINATOR = "\\$0$"

# Seats asked for in every fare quote request.
SEAT_COUNT = 2

# k-means settings: number of areas and number of centre moves.
K_CLUSTERS = 8
K_MOVES = 10

# Marker written for NULL fields in tab-separated exports.
NULL_MARKER = "nan"
