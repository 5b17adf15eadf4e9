SELECT * EXCLUDE (is_sound) FROM ($cleaned_suppliers) WHERE is_sound
