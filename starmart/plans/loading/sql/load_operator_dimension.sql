SELECT * EXCLUDE (is_sound) FROM ($cleaned_operators) WHERE is_sound
