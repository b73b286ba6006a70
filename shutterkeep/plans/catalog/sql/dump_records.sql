-- uses: dump_photos
SELECT * EXCLUDE (dump_file) FROM dump_photos
