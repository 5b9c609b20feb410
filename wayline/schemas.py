"""Declared layouts of the feed's data at each stage, from captured bytes to stored positions."""

CAPTURE_FILES_SCHEMA = (
    "file_name string, capture_id string, segment int, landed_at timestamp, body binary"
)

FEED_LINES_SCHEMA = (
    "capture_id string, segment int, line_no bigint, line string, received_at timestamp"
)

MESSAGES_SCHEMA = "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, msg_time timestamp"

POSITIONS_SCHEMA = """
    msg_time timestamp, event string, id string, resource_type string, bearing double,
    current_status string, current_stop_sequence int, label string, latitude double,
    longitude double, speed double, updated_at timestamp, route string, stop string, trip string,
    msg_partition int, msg_offset bigint, item_pos int
"""

POINT_LINES_SCHEMA = "snapshot_id bigint, file_name string, line_no bigint, line string"

# A message is identified by its place in the topic, and a report by its place in the message.
MESSAGE_KEY = ("msg_partition", "msg_offset")
REPORT_KEY = (*MESSAGE_KEY, "item_pos")

# The order in which a path is travelled. Arrival only breaks ties between equal report times.
PATH_ORDER = ("report_time", *REPORT_KEY)

# The feed's event names: a fleet snapshot, one vehicle's news, and a vehicle leaving the feed.
RESET = "reset"
UPDATE = "update"
REMOVE = "remove"
REPORT_EVENTS = (RESET, UPDATE)
CHANGE_EVENTS = (RESET, UPDATE, REMOVE)

# A vehicle's status with respect to the stop that it reports.
MOVING = "MOVING"
ARRIVING = "ARRIVING"
STOPPED = "STOPPED"
STATUSES = (MOVING, ARRIVING, STOPPED)

# The keys of a vehicle object's `attributes`, with the types that they are read as.
ATTRIBUTE_TYPES = {
    "bearing": "double",
    "current_status": "string",
    "current_stop_sequence": "int",
    "label": "string",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
    "updated_at": "timestamp",
}

# The keys of a vehicle object's `relationships`; each holds its value at `data.id`.
RELATIONSHIPS = ("route", "stop", "trip")


def column_names(layout: str) -> list[str]:
    """The names in a flat layout such as `POSITIONS`."""
    return [field.split()[0] for field in layout.split(",")]
