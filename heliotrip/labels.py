"""Categorical labels used in the inputs and results, spelt exactly as analysts see them."""

# Grid regions that have a frequency series and an installed-capacity series.
REGIONS = ("QLD", "NSW", "VIC", "SA", "TAS", "WA")

# Connection types of circuits that measure solar output.
PV_TYPES = ("pv_site_net", "pv_site", "pv_inverter_net", "pv_inverter")

# Placeholder for null when values are concatenated into a string.
MISSING = "NA"


class Variant:
    """The version of the site and circuit metadata that a result is based on."""

    RAW = "raw"
    CLEAN = "clean"
    ALL = (RAW, CLEAN)


class SizeGroup:
    """Size groups of the capacity registry."""

    SMALL = "<30 kW"
    LARGE = "30-100kW"
    ALL = (SMALL, LARGE)


class Standard:
    """Editions of the AS4777 inverter standard, oldest first."""

    OF_2005 = "AS4777.3:2005"
    TRANSITION = "Transition"
    OF_2015 = "AS4777.2:2015"
    VDRT = "AS4777.2:2015 VDRT"
    ALL = (OF_2005, TRANSITION, OF_2015, VDRT)


class Response:
    """Categories of circuit response in the minutes after a disturbance."""

    RIDE_THROUGH = "1 Ride Through"
    CURTAIL = "2 Curtail"
    DROP_TO_ZERO = "3 Drop to Zero"
    DISCONNECT = "4 Disconnect"
    OFF_AT_T0 = "5 Off at t0"
    NOT_ENOUGH_DATA = "6 Not enough data"
    DROPOUT = "UFLS Dropout"
    UNDEFINED = "Undefined"
    # Categories where the circuit was running and kept reporting, so its inverter's behaviour was observed.
    OBSERVED = (RIDE_THROUGH, CURTAIL, DROP_TO_ZERO, DISCONNECT)


class LoadSheddingStatus:
    """Whether a meter stopped reporting because of under-frequency load shedding (UFLS)."""

    DROPOUT = "UFLS Dropout"
    NO_DROPOUT = "No UFLS Dropout"


class Zone:
    """Concentric distance zones around a disturbance, innermost first."""

    RINGS = ("1 Zone", "2 Zone", "3 Zone")
    BEYOND = "4 Undefined"


class DroopVerdict:
    """Compliance verdicts for a circuit's response to over-frequency."""

    COMPLIANT = "Compliant"
    RESPONDING = "Non-compliant Responding"
    NON_COMPLIANT = "Non-compliant"
    DISCONNECTED = "Disconnect/Drop to Zero"
    DROPOUT = "UFLS Dropout"
    OFF_AT_T0 = "Off at t0"
    NOT_ENOUGH_DATA = "Not enough data"
    UNDEFINED = "Undefined"


class SiteDroopVerdict:
    """Compliance verdicts for a whole site's response to over-frequency."""

    COMPLIANT = "Compliant"
    ABOVE_IDEAL = "Above Ideal Response"
    NON_COMPLIANT = "Non Compliant"
    AMBIGUOUS = "Ambiguous"


class ReconnectionVerdict:
    """Compliance verdicts for how quickly a disconnected circuit reconnected."""

    COMPLIANT = "Compliant"
    NON_COMPLIANT = "Non Compliant"
    UNSURE = "Unsure"
    CANNOT_BE_SET = "Cannot be set"


class ManualVerdict:
    """Verdicts that analysts assign during manual review."""

    NOT_SET = "Not set"
    UNSURE = "Unsure"
    DROOP = (
        "Compliant",
        "Non-compliant",
        "Non-compliant Responding",
        "Disconnect",
        UNSURE,
    )
    RECONNECTION = ("Compliant", "Too Fast", "Too Slow", UNSURE)
