"""shaftwatch: vibration monitoring of rotating shafts on Apache Spark.

Regularly sampled, three-channel accelerometer recordings are cut into fixed-length
frames, turned into magnitude spectra, scaled, scored by small dense networks and
summarised into monitoring and evaluation reports. Every step is a DataFrame
operator, so the same code runs on a laptop session and on a large cluster.
"""

CHANNELS = ("Vibration_1", "Vibration_2", "Vibration_3")
MEASURES = ("V_in", "Measured_RPM") + CHANNELS
DEFAULT_FRAME_LENGTH = 4096
DEFAULT_SEED = 42
