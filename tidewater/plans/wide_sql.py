"""The wide booking table as SQL over the raw tables (DuckDB or Spark SQL).

The SQL statements of the jobs' results start from this common table expression.  Day-first
dates parse only when they are exactly ``dd/MM/yy`` naming a real day.
"""



def wide_sql(name: str, reservations: str, activities: str, reviews: str) -> str:
    """The wide table over other fact tables, as a common table expression called ``name``."""
    sql = WIDE_TABLE_SQL.replace("wide AS (", f"{name} AS (", 1)
    for table, other in (("reservasi_wisata r", reservations), ("aktivitas_wisata a", activities),
                         ("ulasan_preferensi u", reviews)):
        sql = sql.replace(f" {table}\n", f" {other} {table[-1]}\n").replace(f" {table} ON", f" {other} {table[-1]} ON")
    return sql


WIDE_TABLE_SQL = """
wide AS (
  SELECT r.ID_Reservasi AS id_reservasi, r.ID_Pembayaran AS id_pembayaran,
         r.ID_Wisatawan AS id_wisatawan, r.Nama AS nama, r.Nomor_Telepon AS nomor_telepon,
         r.Tanggal_Reservasi AS tanggal_reservasi, r.Jumlah_Orang AS jumlah_orang,
         r.Total_Biaya AS total_biaya, p.kategori AS kategori,
         p.deskripsi AS deskripsi_wisatawan, j.jenis_pembayaran AS jenis_pembayaran,
         j.deskripsi AS deskripsi_pembayaran, a.ID_Aktivitas AS id_aktivitas,
         a.Tanggal_Wisata AS tanggal_wisata, m.nama_aktivitas AS nama_aktivitas,
         m.deskripsi AS deskripsi, m.durasi AS durasi, u.Tanggal_Ulasan AS tanggal_ulasan,
         u.Rating AS rating, u.Komentar AS komentar, u.Preferensi AS preferensi
  FROM reservasi_wisata r
  JOIN master_profil_wisatawan p ON r.ID_Wisatawan = p.id_wisatawan
  JOIN master_jenis_pembayaran j ON r.ID_Pembayaran = j.id_pembayaran
  JOIN aktivitas_wisata a ON a.ID_Reservasi = r.ID_Reservasi
  JOIN master_aktivitas_wisata m ON a.ID_Aktivitas = m.id_aktivitas
  JOIN ulasan_preferensi u ON u.ID_Reservasi = r.ID_Reservasi
)"""


def day_first_sql(col: str) -> str:
    """DuckDB expression parsing a strict ``dd/MM/yy`` text column into a DATE."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime('20' || substr({col}, 7, 2) || '-' || substr({col}, 4, 2)"
        f" || '-' || substr({col}, 1, 2), '%Y-%m-%d') AS DATE) END"
    )


TYPED_EXTRACT_SQL = f"""
extract AS (
  SELECT * REPLACE (
    {day_first_sql('tanggal_reservasi')} AS tanggal_reservasi,
    {day_first_sql('tanggal_wisata')} AS tanggal_wisata,
    {day_first_sql('tanggal_ulasan')} AS tanggal_ulasan)
  FROM wide
)"""

WITH_WIDE = "WITH " + WIDE_TABLE_SQL + "\n"
WITH_EXTRACT = "WITH " + WIDE_TABLE_SQL + ",\n" + TYPED_EXTRACT_SQL + "\n"
