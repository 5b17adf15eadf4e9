SELECT customer_id, zone, signup_date FROM ($cleaned_customers) WHERE is_sound
