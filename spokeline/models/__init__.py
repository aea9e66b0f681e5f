"""Models trained on trip data: durations, rider types, demand, destinations and anomalies."""
