"""French messages for support staff and prompt text for the language model."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, lower

from linepulse.families import Family
from linepulse.functions.numbers import first_match, map_lookup

# Display name and unit of each measurement.
MEASURES = {
    "temperature_c": ("température", "°C"),
    "rx_power_dbm": ("puissance reçue", "dBm"),
    "bias_current_ua": ("courant du laser", "µA"),
    "supply_voltage_v": ("tension d'alimentation", "V"),
    "downstream_curr_rate_kbps": ("débit descendant", "kbps"),
    "downstream_max_rate_kbps": ("débit descendant maximal", "kbps"),
    "snr_margin_down_db": ("marge de bruit", "dB"),
    "attenuation_down_db": ("atténuation", "dB"),
    "crc_errors_total": ("compteur CRC", "erreurs"),
}

HEALTH_LABELS = {"optimal": "Optimal", "degraded": "Dégradé", "critical": "Critique"}

# Recommended action for each trend risk level.
ADVICE = {
    "fibre": {
        "critique": "Envoyer un technicien sans délai : la liaison optique est sur le point de tomber",
        "eleve": "Programmer une visite pour contrôler la jarretière, les connecteurs et les soudures",
        "modere": "Prévoir une mesure optique lors de la prochaine tournée",
        "faible": "Garder la box à l'œil lors des prochains relevés",
        "stable": "Rien à faire : la puissance reçue ne baisse pas",
    },
    "copper": {
        "critique": "Envoyer un technicien sans délai : la ligne est sur le point de se désynchroniser",
        "eleve": "Programmer une visite cette semaine pour contrôler la paire et les filtres",
        "modere": "Prévoir un test de ligne lors de la prochaine tournée",
        "faible": "Garder la ligne à l'œil lors des prochains relevés",
        "stable": "Rien à faire : la marge de bruit ne baisse pas",
    },
}

# Risk description for each technician-assigned root-cause label, in match priority order.
RISKS = {
    "fibre": {
        "OPTICAL_AGING": "Le laser s'use et finira par lâcher",
        "CRITICAL_FIBER_ISSUE": "La fibre est peut-être pliée ou près de rompre",
        "ENVIRONMENTAL": "La chaleur ou l'humidité perturbe l'équipement",
        "POWER_ISSUE": "L'alimentation de la box est irrégulière",
        "NORMAL": "Le signal baisse alors qu'aucun défaut n'est signalé",
    },
    "copper": {
        "Line degradation": "La paire de cuivre se détériore",
        "High Interference / Noise": "Une source de bruit électrique perturbe la ligne",
        "Crosstalk / Saturation": "Les lignes voisines brouillent celle-ci",
        "Configuration / Ports overload": "Le port est surchargé ou mal configuré",
        "NORMAL": "La marge baisse alors qu'aucun défaut n'est signalé",
    },
}
GENERAL_RISKS = {
    "none": "Pas de risque en vue",
    "other": "Le signal baisse pour une raison à établir sur place",
}

PROMPT_TEMPLATE = """\
Tu assistes le support technique d'un opérateur de réseau d'accès.

Constat : %s
Le modèle de santé attribue à cet état une probabilité de %.1f%%.

Causes connues pour ce type de ligne :
%s\
Retiens les trois causes qui expliquent le mieux ces mesures et répartis 100%% entre elles.
Ta réponse est un seul objet JSON, sans autre texte, de cette forme :
{"device_id": "...", "diagnostic": {"cause_principale": "...", "probabilites": {\
"cause_1": {"nom": "...", "probabilite": "NN%%"}, \
"cause_2": {"nom": "...", "probabilite": "NN%%"}, \
"cause_3": {"nom": "...", "probabilite": "NN%%"}}, \
"explication": "...", "action_recommandee": "..."}}
"""


def risk_cause(root_cause: Column, level: Column, family: Family) -> Column:
    """Return ``none`` if stable, else the first known label found in ``root_cause`` (ignoring case), or ``other``."""
    cause_lower = lower(root_cause)
    label_cases = (
        (cause_lower.contains(label.lower()), label) for label in RISKS[family.name]
    )
    return first_match([(level == "stable", "none"), *label_cases], "other")


def risk_text(cause: Column, family: Family) -> Column:
    """Look up the risk description for a :func:`risk_cause` result."""
    return map_lookup(cause, RISKS[family.name] | GENERAL_RISKS)


def advice(level: Column, family: Family) -> Column:
    """Look up the recommended action for a trend risk level."""
    return map_lookup(level, ADVICE[family.name])


def outlook_message(
    outlook: Column, signal: Column, remaining: Column, family: Family
) -> Column:
    """Format the outlook as a message with the latest signal value and the number of remaining readings."""
    name, unit = MEASURES[family.signal]
    prefix = f"La {name} est de %.2f {unit}"
    threshold_text = f"seuil de {family.threshold:g} {unit}"
    messages = {
        "stable": format_string(f"{prefix} et ne baisse pas", signal),
        "crossed": format_string(
            f"{prefix} : le {threshold_text} est déjà atteint", signal
        ),
        "expected": format_string(
            f"{prefix} et atteindra le {threshold_text} dans %.2f relevés",
            signal,
            remaining,
        ),
    }
    return map_lookup(outlook, messages, f"Il manque des relevés pour suivre la {name}")


def measurement_sentence(
    device_id: Column, health_label: Column, family: Family
) -> Column:
    """Format a device's health label and feature values as one sentence."""
    formatted_values = (
        format_string(
            "{} = %s {}".format(*MEASURES[name]),
            coalesce(col(name).cast("string"), lit("?")),
        )
        for name in family.features
    )
    return format_string(
        "L'équipement %s est classé %s : %s.",
        device_id,
        health_label,
        concat_ws(" ; ", *formatted_values),
    )
