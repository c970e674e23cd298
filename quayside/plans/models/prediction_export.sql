-- uses: stream_scoring
SELECT passengerid, prediction AS survived FROM stream_scoring
