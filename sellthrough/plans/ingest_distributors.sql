SELECT distributor_id, distributor FROM file_distributors
