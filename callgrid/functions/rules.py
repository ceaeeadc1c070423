"""Site rules: code lists, decode tables and label patterns.

These values define what the reports count, so they are kept together here
and passed as plain data to the operators.  A site with different codes
passes its own lists instead.
"""

from __future__ import annotations

# Dialer result codes (phone_result_id) grouped into nine outcome classes.
# Codes outside every class stay in the attempt count but in no class.
DIAL_OUTCOMES: dict[str, list[int]] = {
    "voice": [0, 1],
    "wrong_number": [304],
    "busy": [301, 308],
    "no_answer": [303, 310, 312],
    "agent_error": list(range(200, 210)) + [299],
    "telephony_error": [-2, 210, 211, 212, 305, 313, 314, 315],
    "client_reject": [300, 306, 307, 316],
    "system_error": [-1, 100, 101, 102, 103, 104, 213, 214, 317, 318, 399, 400, 401, 500, 600, 700],
    "fax_machine": [2, 3, 309, 311],
}

# Result code that marks an attempt dropped before an agent took it.
LOST_RESULT = 209

# Result codes that mean a live voice answered.
REACHED_RESULTS = [0, 1]

# Agent state codes 0-31 and their names; any other code decodes to null.
AGENT_STATES: list[str] = [
    "LOGGED_OFF", "LOGGED_ON", "NOT_READY", "READY", "TALKING", "WORK_NOT_READY",
    "WORK_READY", "BUSY_OTHER", "RESERVED", "CALL_INITIATED", "CALL_HELD",
    "CALL_RETRIEVED", "CALL_TRANSFERRED", "CALL_CONFERENCED", "UNKNOWN", "OFFER_TASK",
    "OFFER_APPLICATION_TASK", "START_TASK", "START_APPLICATION_TASK", "PAUSE_TASK",
    "RESUME_TASK", "WRAPUP_TASK", "END_TASK", "INTERRUPT_TASK", "INTERRUPT_DONE",
    "INTERRUPT_UNACCEPTED", "MAKE_AGENT_READY", "MAKE_AGENT_NOT_READY", "TASK_INIT_REQ",
    "TASK_INIT_IND", "ROUTER_ASSIGNED_TASK", "PRE_CALL_TIMEOUT",
]

# Agent event types in agent_events.event.
EVENT_LOGIN, EVENT_LOGOUT, EVENT_NOT_READY = 1, 2, 3

# Business not-ready reasons (reason_code -> column suffix).
BUSINESS_REASONS: dict[int, str] = {
    10: "break", 20: "lunch", 30: "supervisor_call", 40: "supervisor_task", 50: "mentoring",
    60: "technical_issue", 70: "async_channels", 80: "outbound", 90: "training",
    100: "coaching", 110: "quality_feedback", 120: "post_processing", 130: "end_of_shift",
    140: "meeting",
}

# System reasons the switch writes itself (reason_code -> column suffix).
SYSTEM_REASONS: dict[int, str] = {
    0: "none", 999: "supervisor", 20001: "forced_logout", 20003: "agent_logout",
    32762: "off_hook", 32767: "ring_no_answer", 50002: "connection_failure",
    50006: "call_while_ready", 50010: "overlap", 65534: "reset", 65535: "reinit",
}

REASON_LUNCH, REASON_OUTBOUND, REASON_POST_PROCESSING = 20, 80, 120

# Peripheral call types of call legs.
CALL_TYPE_MANUAL_OUT = 9
CALL_TYPE_DIALER = 10
INBOUND_CALL_TYPES = [2, 3, 4, 5, 6, 12]
TRANSFER_DISPOSITIONS = [28, 29]
# variable1 value that marks an outgoing leg among inbound call types.
OUTGOING_MARK = "Исходящий"

# Dialer contact states: entered the dialer, and closed.
CONTACT_STATE_ENTERED = 1
CONTACT_STATES_CLOSED = [110, 111, 112, 113, 114, 115, 121]

# Client type of a campaign from its upper-cased name.
PRIVATE_MARKERS = ["MIX", "B2C"]
CORPORATE_MARKERS = ["B2B", "В2В"]  # Latin, and Cyrillic "В" in place of both B
PRIVATE_CLIENT, CORPORATE_CLIENT = "ФЛ", "ЮЛ"

# Voice-menu variables that carry milestone labels, and the region variables.
LABEL_VARIABLES = ["ReportData", "EndCall"]
REGION_ELEMENTS = ["SET_REGION", "LOG_Region_City", "Database_GetRegion"]
REGION_NAME_VAR, REGION_ID_VAR = "RegionAbonent", "RegionIDAbonent"

# Label that opens a call's journey through the menu (SQL LIKE pattern).
WELCOME_MARKER = "Begin_NPP_%_Welcome"

# Twenty menu milestones: counter name -> (LIKE pattern, exact match?).
# The technical-topic counter compares the label exactly.
IVR_MILESTONES: list[tuple[str, str, bool]] = [
    ("entered", "Begin_NPP_%_Welcome", False),
    ("dropped_in_welcome", "AR_NPP_%_Welcome_EndCall", False),
    ("out_of_hours", "AR_NPP_%_NotWork_EndCall", False),
    ("reached_choice_menu", "NPP_%_Vybor", False),
    ("hung_up_before_choice", "AR_NPP_%_Vybor_EndCall", False),
    ("made_no_choice", "EER_NPP_%_NN_EndCall", False),
    ("from_client", "NPP_%_Client", False),
    ("dropped_in_recording", "AR_NPP_%_Zapisi_EndCall", False),
    ("client_to_agent", "OER_NPP_%_Client_TransAgent", False),
    ("reached_installer_menu", "NPP_%_MM", False),
    ("hung_up_before_installer_menu", "AR_NPP_%_MM_EndCall", False),
    ("topic_reschedule", "NPP_%_Perenos zayavki", False),
    ("topic_cancel", "NPP_%_Otmena zayavki", False),
    ("topic_sale", "NPP_%_Prodazha", False),
    ("topic_other", "NPP_%_Drugie_voprosy", False),
    ("topic_technical", "OER_NPP_DV_NTPVS_TransAgent", True),
    ("no_topic_once", "NPP_%_NN1_goto_MM_NPP", False),
    ("no_topic_twice", "OER_NPP_%_NN2_EndCall", False),
    ("dropped_in_survey", "AR_NPP_%_Ocenka_EndCall", False),
    ("installer_to_agent", "OER_NPP_%_TransAgent", False),
]

# Topic counters that share K10's denominator.
IVR_TOPICS = ["topic_reschedule", "topic_cancel", "topic_sale", "topic_other",
              "topic_technical", "no_topic_twice"]

# Script left out of the regional funnel.
FUNNEL_EXCLUDED_SCRIPT = "PCS_NPP_B2C"

# Fixed offset of the switch's UTC start stamps from local time, in hours.
UTC_OFFSET_HOURS = 3

# Clock tolerance between dialer and switch, in seconds.
LINK_TOLERANCE_SECONDS = 2

# Marker in the default skill's name.
DEFAULT_SKILL_MARKER = "Cisco_Voice.default"

# Length of a counter slot in seconds.
SLOT_SECONDS = 900
